"""Readers of point tables and text lines, and the text sinks."""
