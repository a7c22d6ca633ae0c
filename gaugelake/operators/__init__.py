"""DataFrame building blocks: reshaping, deduplication, merging, and skew-tolerant ordering and joins."""
