"""DataFrame -> DataFrame building blocks: columns, checks, merges, ids, history."""
