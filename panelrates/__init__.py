"""Rate analytics and regression for panels of counts and populations, on Apache Spark."""

__version__ = "0.2.0"
