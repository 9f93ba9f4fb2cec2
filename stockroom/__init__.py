"""Retail catalogue, stock and order analytics as PySpark jobs.

``stockroom.jobs`` holds ready-to-run jobs taking ``(spark, folder)``;
``stockroom.plans`` the DataFrame-level queries they are built from.
"""

__version__ = "0.1.0"
