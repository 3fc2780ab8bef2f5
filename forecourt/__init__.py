"""Forecourt: load retail fuel-price data from raw files into a star schema with Apache Spark."""

__version__ = "0.1.0"
