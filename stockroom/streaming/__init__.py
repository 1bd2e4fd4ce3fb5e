"""Structured Streaming: topic sources, message decoders and restart-safe sinks."""
