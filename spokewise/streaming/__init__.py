"""Structured Streaming jobs.

Each takes a streaming DataFrame from any source and a `StreamTarget`, commits to the target's store
once per micro-batch, and resumes from its checkpoint.
"""
