"""Customer value and sales analytics for restaurant chains, on Apache Spark."""

__version__ = "0.1.0"
