"""ledgerline: holdings valuation and versioned tables on Spark.

The library values holdings bought along a product hierarchy, keeps live tables
with their version history, checks their integrity, and mirrors tables from a
row-change log, all as Spark DataFrame jobs.
"""

__all__ = ["schemas", "session"]
