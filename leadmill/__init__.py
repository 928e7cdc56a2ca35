"""Turn job postings into qualified company leads with Apache Spark."""

__version__ = "0.1.0"
