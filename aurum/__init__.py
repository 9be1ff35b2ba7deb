"""Spot-price analytics for precious metals on Apache Spark.

The package turns landed quote responses and tick messages into a
date-partitioned raw price table, computes session and history analytics over
it (snapshots, spikes, momentum, ratios, trends), runs retrieval-augmented
commentary as distributed jobs, and serves the reports written on top.

Every operator is a function from DataFrames to a DataFrame, shared by batch
and streaming code.  ``aurum.jobs`` holds ready-made entry points that take a
SparkSession and a folder of Parquet tables.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
