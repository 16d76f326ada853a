"""Declared schemas, readers, curation and writers for the flight tables."""
