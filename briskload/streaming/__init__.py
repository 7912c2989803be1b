"""Structured Streaming loads: archived days as they are published, and the record feed."""
