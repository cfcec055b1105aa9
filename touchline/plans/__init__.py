"""Batch jobs that read inputs, chain operators and models, and save their results."""
