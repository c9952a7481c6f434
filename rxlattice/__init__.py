"""Drug mention graphs and sales reports as PySpark jobs."""

__version__ = "0.1.0"
