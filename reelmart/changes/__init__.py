"""Change data capture (CDC) jobs: merges, history and incremental marts."""
