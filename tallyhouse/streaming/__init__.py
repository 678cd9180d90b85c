"""Tables updated incrementally by Structured Streaming as feed lines and order lines arrive."""
