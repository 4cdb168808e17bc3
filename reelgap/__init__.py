"""Catalog-versus-trending analytics on Spark.

Compares what a title catalog offers with what audiences watch: loads the
catalog records, the trending-title snapshot history and the feed's genre
lookup, cleans them, maps genres to one shared vocabulary and builds facts,
dimensions, the genre supply-versus-demand gap, daily trend metrics and
dashboard tables, in batch or incrementally with Structured Streaming.
"""
