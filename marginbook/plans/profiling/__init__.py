"""Data profiling of the measure columns, per merchant and overall."""
