"""Readers: stored tables, saved catalogue pages and checksum responses, CSV uploads, staged
payloads and the remote catalogue service."""
