"""Composed jobs: prescription, feature table, models, run history and input tracking."""
