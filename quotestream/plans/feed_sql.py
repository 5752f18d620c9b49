"""Reference SQL for the feed jobs that need no JSON decoding, over a view named ``feed_lines``."""

# Stored lines of files that arrived at or after the start of the review period (UTC).
READ_FEED_SINCE_SQL = """
SELECT file_name, line_no, arrival_ts, value
FROM feed_lines
WHERE arrival_ts >= TIMESTAMPTZ '2025-06-16 00:00:00+00'
"""
