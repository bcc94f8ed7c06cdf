"""NumPy and Arrow routines that work on one bounded block of data inside a task."""
