"""Wakeline: a ship-position (AIS) lakehouse and vessel-behaviour analytics on Apache Spark."""

__version__ = "0.1.0"
