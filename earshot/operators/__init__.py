"""DataFrame operators: flattening, dimensions, metrics, checks and lookups."""
