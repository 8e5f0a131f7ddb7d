"""Generic DataFrame operators: keys, keyed loads, lookups, quality checks and layouts."""
