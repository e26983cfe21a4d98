"""Flight on-time analytics on Spark: reports, lookups, search, delay models and streams."""

__version__ = "0.1.0"
