"""pipelens: sales-pipeline analytics as Spark DataFrame jobs.

The library loads raw CRM exports (deals, accounts, products, sales teams),
validates and cleans them, and answers revenue, win-rate, velocity and
ranking questions about the pipeline.  Every function takes and returns
Spark DataFrames, so Catalyst plans each job as one query over whole tables.
"""

__version__ = "0.1.0"
