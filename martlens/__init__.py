"""martlens: marketplace customer analytics on Spark.

Raw order, line, customer, product, seller, payment, review and geography
tables become a typed star schema, a per-customer feature store, customer
segments, a repeat-purchase model, twelve-month lifetime values and the
aggregates of a customer dashboard. Every step is a Spark DataFrame job.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
