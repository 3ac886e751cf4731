"""Generic DataFrame operators: visibility, lookups, ranking, nesting and search."""
