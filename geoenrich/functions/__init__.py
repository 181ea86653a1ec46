"""Column expressions: dates and week buckets, grid cells and keys, label arrays, cache keys, JSON messages."""
