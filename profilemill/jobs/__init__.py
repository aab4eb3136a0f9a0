"""Batch jobs that update persisted state: the profile table, models and vector tables."""
