"""Publish uploaded objects as files for downstream jobs."""
