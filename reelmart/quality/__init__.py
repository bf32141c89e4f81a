"""Data quality assertions, violation reports, load monitoring and duplicate detection for the catalog."""
