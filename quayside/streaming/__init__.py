"""Structured Streaming jobs.

Each ``start_*`` function takes any streaming DataFrame and a storage root. It stores its checkpoint
alongside its tables, so a restart resumes the query. Each ``stream_*`` job replays an input table
through one of them in micro-batches and returns the stored result; see
``runner.read_input_stream``. No stream uses a watermark, so late data is never dropped.
"""
