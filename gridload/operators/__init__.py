"""DataFrame operators: grid reading, reshaping, resolving and status."""
