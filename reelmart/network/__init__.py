"""Reports on the network of actors and their shared films."""
