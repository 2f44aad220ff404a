"""NumPy data structures for vectorized batch processing within a task."""
