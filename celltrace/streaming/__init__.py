"""Structured Streaming jobs: running means, latest state, counts and replays."""
