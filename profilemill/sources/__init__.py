"""Data sources and sinks: files, topics, the profile table, picture hosts and models."""
