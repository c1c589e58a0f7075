"""Marketplace listing, price and salary analytics on Spark."""

__version__ = "0.1.0"
