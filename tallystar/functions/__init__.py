"""Shared column expressions for money, dates, text and sales measures."""
