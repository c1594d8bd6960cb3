"""Reports on revenue, pricing, products, customers and sales representatives.

Every report aggregates order lines first, so partial aggregation reduces hot keys before the
shuffle. Plain window functions then run only over partitions bounded by the date range, such as
one row per day for a customer; any other ordering uses :mod:`tallystar.operators.ordering`.
"""
