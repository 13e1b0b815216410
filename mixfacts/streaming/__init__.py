"""Stored tables updated incrementally from streaming inputs."""
