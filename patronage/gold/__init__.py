"""Silver to Gold: the seven customer and sales tables."""
