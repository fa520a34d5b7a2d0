"""Data sources and sinks: input tables, versioned tables, topics and staged text files."""
