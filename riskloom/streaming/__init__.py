"""Structured Streaming queries for serving and monitoring. All of them can be stopped and restarted."""
