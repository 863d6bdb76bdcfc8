"""Preparation of training text: deduplication, filtering, mixing and packing of document tables."""
