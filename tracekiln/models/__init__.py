"""Models trained on the live instance table. Training is deterministic for a given input."""
