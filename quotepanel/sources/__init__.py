"""Readers and writers: landed price lines, manifests, ticker lists and reports."""
