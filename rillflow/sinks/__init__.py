"""Sinks: text and CSV folders, declared CSV tables, upsert logs, topics and list stores."""
