"""DataFrame transformations that are independent of storage paths and shared by batch and streaming jobs."""
