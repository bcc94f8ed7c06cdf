"""Profit and loss by period, source and segment."""
