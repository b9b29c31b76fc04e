"""Bronze to Silver: typed order lines and options, deduplicated by key."""
