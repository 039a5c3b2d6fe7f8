"""DataFrame operators: hierarchy, prices, versions, integrity checks, changes."""
