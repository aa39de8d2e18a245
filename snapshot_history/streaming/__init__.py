"""Structured Streaming versions of the load, the inventory counts and the dimension."""
