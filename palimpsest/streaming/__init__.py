"""Structured Streaming forms of ingest, mirroring, edit sync and action apply.

Every sink writes one folder per micro-batch id, so a batch that is retried
after a failure overwrites its own output, and the checkpoint decides which
input a batch id covers: a stop and a restart neither lose nor repeat rows.
"""
