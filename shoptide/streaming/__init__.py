"""Shared streaming job utilities: run modes, end-of-input handling and order-sensitive steps."""
