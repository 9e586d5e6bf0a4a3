"""Basketball statistics on PySpark: extracts, versioned tables, streams, reports and models."""

__version__ = "0.1.0"
