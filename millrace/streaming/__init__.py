"""Structured Streaming: sources, event-time operators and exactly-once sinks."""
