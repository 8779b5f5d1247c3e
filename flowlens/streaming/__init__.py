"""Structured Streaming jobs over arriving exports, packets, flow records and RTP packets."""
