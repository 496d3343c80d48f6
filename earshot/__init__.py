"""earshot: listening-history analytics on Spark.

Landed responses of a music service's "recently played" API are flattened into a
star schema (song, album, artist, feature, fact), loaded into a warehouse without
duplicates (batch or Structured Streaming), and summarised into trailing-week
metrics and a per-listener weekly report.
"""

__version__ = "0.1.0"
