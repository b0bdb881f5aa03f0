"""Clickstream session analytics and purchase prediction on Spark.

The package turns click and purchase logs into per-item and per-session
behaviour features, labels the sessions that bought, draws reproducible
samples of whole sessions, and trains, tunes, evaluates and applies
tree-ensemble classifiers with ``pyspark.ml``.  Every step is a DataFrame
transformation, so the same code runs on a laptop and on a cluster.

Modules:

* ``sources``    -- readers and writers of the logs, the feature exports,
  the feature store and the raw-line ingest with quarantine.
* ``functions``  -- column expressions: zone-free elapsed time, the log's
  timestamp text form, the undefined-value encoding, seeded hashes.
* ``operators``  -- session ordering, item and session features, labels,
  sampling and splits, profiling, evaluation metrics.
* ``plans``      -- model training and tuning, and the end-to-end jobs.
* ``streaming``  -- Structured Streaming versions of ingest, features and labels.
* ``catalog``    -- one function per named report, taking a session and the
  folder that holds the input tables.
"""

__version__ = "0.2.1"
