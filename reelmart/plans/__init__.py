"""The star schema: staging views, dimensions, facts and lookup queries."""
