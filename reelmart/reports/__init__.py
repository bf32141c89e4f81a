"""Read-only reports on the catalog."""
