"""Structured Streaming pipelines for incoming CSV files and the live message feed.

The ``*_stream`` functions build a ``DataStreamWriter`` from any streaming source. :mod:`flowsieve.streaming.jobs`
configures each with a landing directory and a checkpoint. All resume after a restart without data loss or duplicates.
"""
