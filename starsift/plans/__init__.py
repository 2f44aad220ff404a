"""Named queries. Each takes a session and a folder of Parquet tables and returns a DataFrame.

Queries never modify their input folder. A query that wraps a job runs the real job against a
scratch output folder and returns what the job wrote.
"""
