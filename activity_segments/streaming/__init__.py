"""Structured Streaming jobs: continuous validation, profiles, scoring and hourly antenna load."""
