"""Commerce marts on Spark.

Turns raw customer, product, order and order-line exports into cleaned staging
views, an order fact table, customer and product dimensions, customer lifetime
value tiers and recency / frequency / monetary segments, checks them for
duplicate, missing and unexpected values, and answers reporting questions over
them.  Every step is a function from DataFrames to a DataFrame, so Catalyst
plans the whole chain and the work runs on the executors.
"""

__version__ = "0.1.0"
