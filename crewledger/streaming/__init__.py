"""Streaming jobs that update tables incrementally as source rows arrive.

Staff and payroll rows can arrive months late and must still be processed, so the streams use no
watermarks and never drop rows. Each ``*_job`` function takes streaming DataFrames and returns a
``StreamJob``. Each ``*_stream`` function runs a job on the files added since its last run and
returns the output table.
"""
