"""souk: a Spark-native sales warehouse for an online produce marketplace.

The package takes in orders (as a batch or a stream), checks the operational
tables against their declared keys, references and widths, loads a star
schema (calendar, shop, product and campaign dimensions with stable surrogate
keys, order and order-line facts) and serves BI-ready reports on top of it.
It can also generate a repeatable synthetic marketplace at any size.

Layout:

* ``souk.sources``   table specs, reading sources, versioned stores, exports
* ``souk.functions`` column helpers: cleaning, date keys, JSON numbers, hashing
* ``souk.operators`` reusable operators: quality checks, surrogate keys,
  sequence numbering, order intake, data generation
* ``souk.plans``     warehouse build and refresh, reports, analyses, models,
  and the ``(spark, source_dir)`` job functions
* ``souk.streaming`` Structured Streaming jobs: intake, monitor, daily sales
"""

__version__ = "0.1.0"
