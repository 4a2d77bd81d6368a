"""Batch jobs: each one reads its input, applies operators and writes into a workspace."""
