"""Synthetic test data builders and simple, unoptimized reference implementations."""
