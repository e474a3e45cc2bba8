"""Merchant retention analytics on Apache Spark: features, churn models, risk rankings and explanations."""

__version__ = "0.1.0"
