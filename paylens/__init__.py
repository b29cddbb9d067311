"""paylens: payments analytics on Spark.

Pay-in orders (``invoice``), pay-out orders (``withdraw``), support tickets,
order appeals and their lookup lists are read as Spark DataFrames and turned
into payer dashboards, merchant reports, failure-cause breakdowns and order
histories. Every report is a plain function from DataFrames to a DataFrame
built from native Spark expressions, so Catalyst can push filters to the scan,
prune columns and plan the shuffles.
"""

__version__ = "0.1.0"
