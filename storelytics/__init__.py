"""storelytics: Spark jobs for a small online store's data.

The store keeps a catalog (products, categories and their links), orders
with their lines, user accounts and one delivery escrow contract per order.
This package turns the store's per-request logic into set-oriented Spark
jobs: catalog uploads, order placement, the pay / pick-up / deliver
lifecycle, account requests, searches and the owner's sales reports.

Every operator is a function from DataFrames to DataFrames; nothing calls
``collect()``.  Jobs in :mod:`storelytics.jobs` read a folder of store tables
and return the result DataFrame.
"""

__all__ = ["session"]
