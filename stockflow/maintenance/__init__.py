"""Maintenance of stored results as releases arrive, are republished or are withdrawn."""
