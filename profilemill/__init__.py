"""Ingest, edit and score streams of user profiles on Apache Spark."""
