"""Structured Streaming jobs. Results do not depend on row order, batch boundaries or restarts."""
