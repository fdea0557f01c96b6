"""Workforce and compensation analytics on Spark.

The package turns raw salary-survey records into the tables behind a set of
dashboards (workforce, salary, experience and contract, remote work,
geography, modelling).  Every analysis is a lazy Spark ``DataFrame``
transformation; nothing is collected to the driver except a handful of
bounded scalars (cluster centres).

Layout:

* ``functions``  - column expressions: trimming, decoding, labels, rounding.
* ``operators``  - reusable DataFrame operators (counts, shares, windows,
  statistics, k-means, dense codes).
* ``sources``    - table readers/writers and the CSV upload-feed parser.
* ``plans``      - the named analyses, one module per dashboard, plus the
  ingest, data-quality and refresh jobs.
* ``streaming``  - Structured Streaming jobs over the upload feed.
* ``jobs``       - one ``(spark, data_dir)`` entry point per analysis.
"""

__all__ = ["jobs"]
