"""Order change data capture (CDC), warehouse replication and analytics on Spark."""

__version__ = "0.1.0"
