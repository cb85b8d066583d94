"""Flight offer capture, ranking and fare analytics on Apache Spark."""

__version__ = "0.1.0"
