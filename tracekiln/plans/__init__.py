"""DataFrame transformations that build the traces."""
