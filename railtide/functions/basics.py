"""Shared helpers for building column expressions."""

import json
from collections.abc import Callable, Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once even if ``func`` references it repeatedly."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Build a typed literal from a list or dict, which may be nested."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(add, terms)


def floor_div(number: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function("div", number, F.lit(divisor)) - (number % divisor < 0).cast(
        "long"
    )


def floor_double(number: Column) -> Column:
    """Return the floor as a double, so values outside the 64-bit integer range keep their magnitude."""
    return F.when(F.abs(number) < 2.0**52, F.floor(number).cast("double")).otherwise(
        number
    )
