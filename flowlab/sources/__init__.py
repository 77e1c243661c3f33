"""Declared schemas, readers and the ingest of raw flow records."""

from flowlab.sources.flows import (
    CAPTURES_SCHEMA,
    FLOW_SCORES_SCHEMA,
    NETFLOW_SCHEMA,
    RUN_METRICS_SCHEMA,
    FlowTables,
    distinct_records,
    preview,
    read_flows,
    select_features,
)

__all__ = [
    "CAPTURES_SCHEMA",
    "FLOW_SCORES_SCHEMA",
    "NETFLOW_SCHEMA",
    "RUN_METRICS_SCHEMA",
    "FlowTables",
    "distinct_records",
    "preview",
    "read_flows",
    "select_features",
]
