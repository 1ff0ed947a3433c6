"""Structured Streaming jobs: CVE upsert, request validation and scoring."""
