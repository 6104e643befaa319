"""Structured Streaming jobs: watched CSV folders, the message topic, sinks and stateful queries."""
