"""cabflow: taxi-trip analytics on Spark.

Batch cleaning of historical trip files, a trip-duration regression tree,
trip-event stream cleaning and routing, geo serving tables with radius
search, and dashboard summaries, all as DataFrame transformations that run
unchanged on a laptop session or a large cluster.
"""

__all__ = ["session", "schemas"]
