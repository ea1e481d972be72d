"""Structured Streaming jobs: file-by-file fact ingest, a rejection monitor, and a
current-state facility table. Each batch is merged with ``foreachBatch``; the
stream checkpoint records which files are committed, and every merge is
idempotent, so a restart resumes after the last committed file and a
replayed batch changes nothing."""
