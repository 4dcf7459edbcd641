"""Lazy query plans for staged prices, the daily fact table, the stock dimension and histories."""
