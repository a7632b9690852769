"""Structured Streaming jobs that incrementally update stored tables.

Market data can arrive months late and must still be included, so no watermark can bound the state.
Rather than keep all history in Spark's state store, each job uses its stored table as the state:
a micro-batch reads and rewrites only the affected partitions. Every write is tagged with its batch
ID, so replaying a batch after a restart is idempotent.

A ``LiveView`` can be started on any stream with ``runner.start``. The ``stream_*`` jobs run a view
over all available data in a source folder and return its contents.
"""
