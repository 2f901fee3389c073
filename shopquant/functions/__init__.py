"""Column-level helpers.  Each returns a Column, so it serves batch and stream alike."""
