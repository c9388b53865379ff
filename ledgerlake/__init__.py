"""Bank general-ledger analytics on Apache Spark.

The library turns raw ledger feeds (postings, account versions, opening
balances, exchange rates, currencies and the chart of accounts) into keyed
detail tables, daily turnover and balance marts and the monthly Form 101
trial balance. Every computation is a lazy DataFrame plan; nothing is
collected to the driver except row counts and validation summaries.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
