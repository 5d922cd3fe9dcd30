"""Marketplace analytics on Spark.

Cleans raw order, payment, review, product, seller, customer and geolocation
extracts, builds a sales star schema, profiles data quality, reports on sales
and delivery, prepares repeat-purchase and sentiment training data, trains and
evaluates classifiers with Spark ML, and forecasts daily revenue for any
number of series at once. Every job is a DataFrame plan that Spark partitions,
shuffles and optimises; nothing is collected to the driver.
"""

__version__ = "0.1.0"
