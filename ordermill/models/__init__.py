"""Pricing, margin, demand and customer models trained on the orders table."""
