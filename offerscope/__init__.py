"""offerscope: listing-history analytics on Spark.

Daily captures of classifieds search pages are kept as schema.org JSON-LD
documents, flattened into a history of offer rows, and turned into the
datasets a pricing team watches: latest snapshots, price changes, active and
new offers, dealer geography, liquidity rankings, alerts and load reports.

Every operator is a function from DataFrames to a DataFrame, so the same
transforms serve batch backfills and Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
