"""DataFrame transforms of the order flow, shared by batch and streaming jobs."""
