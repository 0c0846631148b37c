"""Readers: captured topics (batch and stream), landed raw tables, relational sources."""
