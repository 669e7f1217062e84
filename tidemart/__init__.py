"""tidemart: a Spark-native real-time warehouse layer for e-commerce data.

Reads database change streams, web access logs, cart events and product
reviews; keeps product, shop, category and organisation dimensions current;
and produces analysis-ready wide tables. Every transformation is a plain
DataFrame function that runs the same way in batch and in Structured
Streaming.
"""

__all__ = ["session", "schemas"]
