"""Load, profile, split, model and serve star ratings with Apache Spark."""

__version__ = "0.1.0"
