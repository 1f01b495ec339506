"""Structured Streaming jobs: each reads an unbounded DataFrame (any source),
keeps its progress in a checkpoint folder, and writes with exactly-once
sinks, so a stopped query resumes without gaps or duplicates."""
