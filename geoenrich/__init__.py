"""geoenrich: Spark jobs that turn geotagged, multi-label city issue reports into feature tables.

The package is organised by what a piece of code is:

* ``functions``  – ``Column -> Column`` expressions (dates, grid cells, label arrays, JSON).
* ``operators``  – ``DataFrame -> DataFrame`` transformations (cleaning, enrichment,
  weather series, HTML tables, labels, models).
* ``sources``    – reading and writing tables, the cell topic and remote fetches.
* ``plans``      – whole jobs over a folder of input tables; each takes ``(spark, data_dir)``.
* ``streaming``  – Structured Streaming forms of the consumers and of report cleaning.
"""

__version__ = "0.1.0"
