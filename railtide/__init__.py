"""Train-delay analytics on Spark: from raw departure boards to reports, models and dispatcher advice."""

__version__ = "0.1.0"
