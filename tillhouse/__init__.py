"""A retail sales warehouse on Spark that builds a star schema and reports from raw POS exports."""

__version__ = "0.1.0"
