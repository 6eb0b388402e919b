"""Structured Streaming forms of catalogue intake, transfer status, job progress and logging."""
