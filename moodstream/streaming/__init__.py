"""Structured Streaming jobs. Each takes a stream, a target and a `RunConfig`, and resumes from its checkpoint."""
