"""Spark pipelines that turn a bank's customer, account and transaction feeds into audited tables."""

__version__ = "0.1.0"
