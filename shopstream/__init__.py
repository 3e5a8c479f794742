"""shopstream: online-shop activity analytics on Spark DataFrames and Structured Streaming.

The package turns two raw feeds into analytics tables and reports:

* app log uploads (start-ups and user actions sent by the shop app), and
* the shop database's change feed (orders, order lines and users).

Every transformation is a plain ``DataFrame -> DataFrame`` function, so the same
code runs over a static table (batch backfill) and over a streaming DataFrame
(micro-batches).  Sub-packages:

``functions``  column expressions (time, text, money, JSON)
``sources``    table and topic readers, table writers (upserts, archives)
``operators``  the transformations, grouped by subject
``plans``      batch jobs that read raw tables, run operators and write tables
``streaming``  long-running Structured Streaming jobs with checkpoints
"""

__version__ = "0.1.0"
