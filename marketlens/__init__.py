"""marketlens: auction-market analytics on Spark DataFrames.

The library turns nested auction-house feed pages and item catalogue
documents into flat tables and answers market questions with composable
``DataFrame -> DataFrame`` operators:

* ``functions``  -- ``Column -> Column`` helpers (unit price, labels, feed parsing)
* ``operators``  -- ``DataFrame -> DataFrame`` building blocks
* ``sources``    -- readers and writers (Parquet, JSON, CSV, JDBC)
* ``plans``      -- end-to-end jobs that read a table folder and return a result
* ``streaming``  -- Structured Streaming versions of the feed jobs
"""

__version__ = "0.1.0"
