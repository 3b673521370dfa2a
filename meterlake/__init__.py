"""Taxi trip analytics on Spark: from raw meter records to a trained, gated and monitored tip model."""

__version__ = "0.1.0"
