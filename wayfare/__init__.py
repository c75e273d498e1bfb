"""Passenger-travel analytics on Spark.

Every operator is a lazy DataFrame transformation built from Spark's own
functions: reading flight legs and passengers, monthly traffic, frequent
flyers, runs of travel away from home, co-travel pairs and their graph,
data-quality checks, CSV reports and streaming ingestion of flight files.
"""

__version__ = "0.1.0"
