"""Spend, payment, stock and price reports for the star schema."""
