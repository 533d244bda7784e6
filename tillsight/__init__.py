"""Retail customer analytics on Spark: from invoice lines to segments, predictions and campaigns."""

__version__ = "0.1.0"
