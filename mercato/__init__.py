"""mercato: a Spark-native warehouse and analytics library for online marketplaces.

Raw order, item, payment, review, customer, seller, product and location extracts
flow bronze -> silver -> gold (a star schema with a retail calendar), and ready-made
reports, dashboard measures and data-quality checks run over the result.  Every job
is a plain function from DataFrames to DataFrames built from Spark's own
expressions, so Catalyst plans it and the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
