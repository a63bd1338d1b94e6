"""Preparation of text for training language models: extraction, scoring, duplicates, mixing, sharding."""
