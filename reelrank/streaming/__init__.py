"""Structured Streaming jobs.

Each job takes ``(spark, data_dir, out_dir, settings)``. By default it processes all available
input, stops and returns the resulting table; rerunning it with the same ``out_dir`` resumes from
the checkpoint. With ``StreamSettings(follow=True)`` it keeps running.
"""
