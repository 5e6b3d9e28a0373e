"""Turn captured career-site responses into clean, deduplicated job records with Apache Spark."""

__version__ = "0.1.0"
