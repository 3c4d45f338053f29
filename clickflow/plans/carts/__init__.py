"""Stateful shopping cart processing."""
