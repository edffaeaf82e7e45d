"""Incremental jobs built on Structured Streaming.

Each call processes the available input and returns; the next call resumes from the checkpoint. Batches are
idempotent, so retries create no duplicates. No watermark is used because the source publishes data years late.
"""
