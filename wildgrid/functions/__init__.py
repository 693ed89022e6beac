"""Column expressions for geometries, bounding boxes, coordinate systems, map tiles and time, plus SQL functions."""
