"""Column-level building blocks: JSON typing, text tokens, pooled statistics."""
