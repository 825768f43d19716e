"""moodgauge: relate the sentiment of forum discussion to opinion polls, as Spark jobs.

The package is organised the way a Spark user thinks about a pipeline:

* ``sources``   - reading the landed tables, CSV and HTML extraction, catalog writes.
* ``functions`` - ``Column -> Column`` helpers (dates, text, lexicon scoring, metrics).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (normalise, filter, limit,
  aggregate, reply trees, snapshots).
* ``plans``     - end-to-end jobs that a data team runs (daily approval, weekly sentiment,
  the combined table, reports, features and the approval model, ingestion, collection).
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
