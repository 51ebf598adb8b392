"""breachlake: Spark-native Bronze, Silver and Gold layers for cybersecurity incident feeds.

The package is a set of plain functions over DataFrames and Columns:

* ``sources``   – CSV and Parquet layers, file fingerprints, manifests, reports, lineage.
* ``functions`` – Column expressions: text, dates, flags, rounding.
* ``operators`` – DataFrame -> DataFrame operators: cleaning, keep-first dedup, joins,
  data-quality rules, exact and approximate statistics, feature preparation, trees.
* ``plans``     – the incident preset that composes the operators into layers and reports.
* ``streaming`` – Structured Streaming versions of Bronze ingest, Silver and rule counts.
"""

__version__ = "0.1.0"
