"""User-activity analytics on Spark: from raw event files to active-user metrics that handle late-arriving data."""

__version__ = "0.1.0"
