"""Data sources and storage: files, databases, SQL dumps and the warehouse."""
