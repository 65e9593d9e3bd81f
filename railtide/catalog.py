"""Job registry for the command-line interface."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from railtide.plans.departures import jobs as departures
from railtide.plans.evaluation import jobs as evaluation
from railtide.plans.experiments import jobs as experiments
from railtide.plans.prediction import jobs as prediction
from railtide.plans.reports import jobs as reports
from railtide.plans.services import jobs as services
from railtide.plans.stations import jobs as stations
from railtide.plans.training_sets import jobs as training_sets
from railtide.plans.zones import jobs as zones
from railtide.streaming import jobs as streaming

_JOB_MODULES = (
    stations,
    zones,
    departures,
    services,
    training_sets,
    reports,
    prediction,
    evaluation,
    experiments,
    streaming,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameter is ``spark``, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }
