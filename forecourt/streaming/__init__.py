"""Structured Streaming jobs.

Each ``*_writer`` function builds a ``DataStreamWriter`` from a streaming DataFrame, ready for
``sinks.start`` or ``sinks.run_available_now``. Each ``stream_*`` job backfills a stream from an
archived table.
"""
