"""Structured Streaming jobs over flow records as the collector delivers them."""

from flowlab.streaming.flows import (
    read_flow_stream,
    start_ingest,
    start_label_counts,
    start_scoring,
)

__all__ = ["read_flow_stream", "start_ingest", "start_label_counts", "start_scoring"]
