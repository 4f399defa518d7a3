"""Football match analytics and half-time predictions on Apache Spark."""

__version__ = "1.0.0"
