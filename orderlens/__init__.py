"""orderlens: order-analytics, feature and scoring jobs for marketplace order data on Spark.

The package turns a shop's order export (orders, lines, payments, reviews, buyers, sellers,
products, zip geolocation) into validated, incrementally appended feature tables, profiles
them, trains and compares satisfaction classifiers with Spark MLlib, and scores request
streams with windowed throughput and latency statistics.
"""

__version__ = "0.1.0"
