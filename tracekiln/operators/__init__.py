"""Domain-agnostic DataFrame operators designed to handle extreme skew from a single hot key."""
