"""Credit-default scoring on Spark: features, models, explanations and drift checks."""

__version__ = "0.1.0"
