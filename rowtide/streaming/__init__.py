"""Structured Streaming jobs: raw ingest, fan-out, resume, mirrors and stateful reports."""
