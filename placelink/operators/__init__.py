"""Generic DataFrame operators: radius join, per-key selection, top-k with
ties, quality checks, connected components and rate-limited lookups."""
