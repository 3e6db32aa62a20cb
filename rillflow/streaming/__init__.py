"""Structured Streaming jobs: runners, per-key state functions and exact closing of event-time windows."""
