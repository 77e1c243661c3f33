"""flowlab: reproducible network-flow classification studies on Spark.

The library reads raw flow records, validates and types them, collapses raw
ground-truth labels into classes, indexes discrete fields, builds feature
vectors with column expressions, splits and folds deterministically, trains
and stores Spark ML classifiers, combines predictions by majority vote, and
computes quality metrics that are kept in a run ledger.

Sub-packages:

* ``flowlab.functions``: column expressions (numeric text parsing, label rules).
* ``flowlab.sources``: declared schemas, readers, record de-duplication, ingest.
* ``flowlab.operators``: indexing, features, splits, votes, metrics, ledger,
  learners and tuning; each takes and returns DataFrames or ML models.
* ``flowlab.plans``: end-to-end jobs that read a table folder and return a
  DataFrame, one per published query.
* ``flowlab.streaming``: Structured Streaming ingest, scoring and counts.
"""

__version__ = "0.1.0"
