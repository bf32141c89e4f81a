"""A film catalog warehouse on Spark: snapshot loads, a star schema and data-quality checks."""

__version__ = "0.1.0"
