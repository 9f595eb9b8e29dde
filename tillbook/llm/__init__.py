"""Preparation of training text: filters, scans, deduplication and mixing of documents."""
