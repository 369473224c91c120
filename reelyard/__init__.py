"""reelyard: Spark jobs that load, clean, enrich and report on film catalogues and their ratings.

The package is organised the way the data flows:

* ``sources``   – reading the raw inputs (catalogue lines, rating files, stored service
  replies, CSV files) with declared types and columns bound by name, plus the sinks
  that replace tables as one unit.
* ``functions`` – Column-to-Column building blocks (null words, title/year split,
  money parsing, JSON reply fields, time buckets).
* ``operators`` – DataFrame-to-DataFrame steps (genre dimension and bridge,
  rating validation, enrichment, integrity checks, dense ids, sketches, models).
* ``plans``     – the jobs a data team runs: the full load, the reports and the
  catalogue and rating summaries.
* ``streaming`` – the rating feed read as a stream with lateness handling.
"""

__version__ = "0.1.0"
