"""Readers and writers: typed table scans, wire decoding, stream sources and sinks."""
