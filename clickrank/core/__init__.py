"""Core utilities that tolerate data skew and executor loss: joins, ordering, top-k, tiling and scratch tables."""
