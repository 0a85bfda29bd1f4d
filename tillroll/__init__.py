"""tillroll: retail sales analytics on Spark.

Ingests the shop's flat sale records (CSV exports, staging tables), models them as a
star schema, and computes reports and data marts on products, customers, time,
stores, suppliers and product quality, publishing them to files and databases.
"""

__version__ = "0.1.0"
