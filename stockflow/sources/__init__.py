"""Data sources: stored tables and the publisher's monthly archives."""
