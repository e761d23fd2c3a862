"""Column-level building blocks: metric parsing, label cleanup, channel rules, URLs."""
