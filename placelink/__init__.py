"""placelink: link and enrich records about physical places on Spark.

Loads dated snapshots by replacement or upsert, cleans names and addresses,
matches records from different sources by distance, name similarity and
business identifier, keeps each match's latest event and history, plans
quota-limited lookups, extracts ratings from their JSON responses and
checks data quality, all as DataFrame functions.
"""

__version__ = "0.1.0"
