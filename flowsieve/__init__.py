"""Cleaning, reporting and attack analytics for labelled network-flow records, on Apache Spark."""

__version__ = "0.1.0"
