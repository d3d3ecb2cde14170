"""starmart: a marketplace sales warehouse on Spark.

Raw CSV files land as all-text staging tables, are cleaned into a star schema of six dimensions and
an item-grain fact, audited, published as one set, and queried by sales reports and dashboard
aggregates.  Every step is a DataFrame job that Spark partitions and shuffles.
"""

__version__ = "0.1.0"
