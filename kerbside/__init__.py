"""Urban mobility analytics on Spark: ingest raw city feeds, clean them into trusted tables and build reports."""

__version__ = "0.1.0"
