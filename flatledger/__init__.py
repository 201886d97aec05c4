"""flatledger: property resale analytics on Spark.

Bulk and incremental loading of sale records into a keyed fact table, keyed
upserts and deletes, and the dashboard's figures per town, period and region,
all as DataFrame and Structured Streaming jobs.
"""
