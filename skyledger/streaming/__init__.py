"""Structured Streaming jobs. None uses a watermark because corrections can arrive years late."""
