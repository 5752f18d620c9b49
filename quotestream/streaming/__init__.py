"""Continuous jobs: watch the feed folder and write each closed window once."""
