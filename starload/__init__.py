"""Load a retail chain's messy expense and inventory workbooks into a star schema warehouse with Spark."""

__version__ = "0.1.0"
