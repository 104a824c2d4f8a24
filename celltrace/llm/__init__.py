"""Operators and jobs that prepare document collections for training language models."""
