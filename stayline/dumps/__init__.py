"""Validate raw text dumps (one JSON object per line) and load them into the tables defined in the schema."""
