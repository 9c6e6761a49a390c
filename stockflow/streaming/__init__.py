"""Structured Streaming jobs: incremental loading of the landing area."""

from stockflow.streaming.landing_stream import (
    load_available_files,
    read_loaded,
    start_landing_stream,
)

__all__ = ["load_available_files", "read_loaded", "start_landing_stream"]
