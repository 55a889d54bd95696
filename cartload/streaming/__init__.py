"""Structured Streaming jobs for table loads and running aggregates.

A job's ``writer(stream_df)`` returns a configured ``DataStreamWriter``; the caller sets the trigger.
Spark may replay the last micro-batch after a restart, so every job is idempotent. Jobs that consume
delivered rows expect all rows of a source file to arrive in the same micro-batch.
"""
