"""Farehouse: a bronze / silver / gold warehouse for taxi trips, built on PySpark."""

__version__ = "0.1.0"
