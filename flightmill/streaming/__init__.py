"""Structured Streaming jobs. Each resumes from its checkpoint and writes exactly once."""
