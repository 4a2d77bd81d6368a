"""Air-quality analytics on Apache Spark: ingest, clean, profile, model and forecast station readings."""

__version__ = "0.1.0"
