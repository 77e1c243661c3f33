"""End-to-end jobs over a folder of study tables.

Each job takes a SparkSession and the folder holding ``netflows.parquet``,
``captures.parquet``, ``flow_scores.parquet`` and ``run_metrics.parquet`` and
returns a DataFrame; jobs that must persist something (models, ledger,
quarantine) write under the shared workspace of that folder.
"""
