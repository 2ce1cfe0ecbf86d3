"""Readers of landed inputs and of the warehouse."""
