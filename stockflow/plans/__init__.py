"""Core transformations that build the published employment panel from filings and the census."""
