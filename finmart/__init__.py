"""finmart: finance and commerce marts on Spark.

Landed feeds of a delivery marketplace, a B2B procurement business, a bank
account and a card gateway go in; typed, deduplicated tables, finance and
business marts, and period reports come out. Every transformation is a
DataFrame plan built from Spark's built-in functions, so Catalyst can prune,
push down and plan the shuffles.
"""

__version__ = "0.1.0"
