"""Data sources and sinks: the lake, file readers and a parser for each raw feed."""
