"""Starsift: app-store review analytics on Apache Spark.

The package is layered, and each layer depends only on those listed above it:

* ``functions``: column expressions for text, dates, ratings and labels.
* ``sources``: I/O for datasets, the review store and scratch tables.
* ``operators`` and ``learning``: DataFrame transformations.
* ``jobs`` and ``streaming``: entry points that read input, write output and produce reports.
* ``plans``: named queries over a directory of Parquet tables.
* ``llm``: text corpus preparation for language model training.
"""

__version__ = "0.2.0"
