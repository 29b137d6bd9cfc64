"""Weather and air-quality time series on Spark, from raw JSON to star schemas and reports."""

__version__ = "0.1.0"
