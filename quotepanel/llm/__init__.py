"""Preparation of training corpora: filtering, deduplication, scoring, formatting and packing."""
