"""Readers and writers: raw tables, landed feeds, datasets and models."""
