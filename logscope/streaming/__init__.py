"""Structured Streaming jobs: line, topic and event-body sources, per-batch
word counts, running word counts and running regional and province reports."""
