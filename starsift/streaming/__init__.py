"""Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame and returns the running query. Each ``stream_*`` job reads an
input table as a stream, processes all available data and returns the resulting table. Rerunning a job with the same
``output_dir`` resumes from its checkpoint.
"""
