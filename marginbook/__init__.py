"""Merchant profitability, measure profiling and migration reconciliation for a card acquirer, built on PySpark."""

__version__ = "0.1.0"
