"""A sales warehouse on PySpark: load order lines from landed CSV files and report on them."""

__version__ = "0.1.0"
