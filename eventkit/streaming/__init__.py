"""Structured Streaming forms of the jobs: sources, stateful processors and sinks."""
