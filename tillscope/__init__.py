"""Customer behaviour analytics on Spark, based on purchase and review data."""

__version__ = "0.1.0"
