"""Structured Streaming jobs: continuous ingest, quarantine and incrementally kept marts.

Every stream reads files with an explicit schema, runs with a checkpoint below the
shared checkpoint folder and writes through ``foreachBatch`` sinks that are idempotent
per epoch, so a restart resumes without loss or double counting.
"""
