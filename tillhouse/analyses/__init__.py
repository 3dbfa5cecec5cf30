"""Analytical queries on sales that the stored reports do not cover.

Each takes a ``SalesModel``, so it can run on a stored star schema or directly on staging data.
"""
