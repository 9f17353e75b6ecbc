"""pricefold: commodity-price and exchange-rate loading as Spark DataFrame jobs.

The package turns landed web pages and uploaded workbook rows into clean, typed
price histories. Every step is a DataFrame transformation:

* ``sources``    reading stored tables, parsing HTML pages, fetching pages
* ``functions``  column expressions (name keys, number parsing, unit catalog, ids)
* ``operators``  reusable table operators (quotes, matching, merges, conversion,
                 rates, planning, quality checks, listings, remarks)
* ``plans``      whole jobs of the form ``job(spark, folder) -> DataFrame``
* ``streaming``  the daily incremental run under Structured Streaming
"""

__version__ = "0.1.0"
