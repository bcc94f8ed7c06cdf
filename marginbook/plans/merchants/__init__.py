"""Merchant-level profitability, pricing and lifecycle analysis."""
