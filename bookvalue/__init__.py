"""Customer lifetime value, churn risk and next-best-offer analytics on Apache Spark."""

__version__ = "0.1.0"
