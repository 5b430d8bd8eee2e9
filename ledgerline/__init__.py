"""Spark-native loading and reporting for multi-vendor commerce events.

Raw events (historical exports and a messy live feed) are admitted into a raw
event store, normalised into orders, payments, refunds and shipments, loaded into
a star-schema warehouse and summarised into daily revenue and data-quality
reports. Every transform is a lazy DataFrame function; I/O lives in
``ledgerline.sources`` and ``ledgerline.sinks``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
