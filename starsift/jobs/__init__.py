"""Batch job entry points. Each job reads its input, writes its output and produces reports."""
