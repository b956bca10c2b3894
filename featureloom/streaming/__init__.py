"""Structured Streaming jobs. Each resumes from a checkpoint and handles replayed batches idempotently."""
