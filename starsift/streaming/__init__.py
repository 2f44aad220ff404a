"""Structured Streaming jobs.

Each job is an object that owns a folder. Its ``writers`` method takes a streaming DataFrame and
returns ``DataStreamWriter`` objects, on which the caller sets a trigger and calls ``start``. Its
attributes are its output tables. Progress is checkpointed in the folder and all writes are
idempotent, so a restart neither loses nor duplicates data. No job uses a watermark: reviews can
arrive months late and duplicates can be arbitrarily far apart, and all must be accounted for.
"""
