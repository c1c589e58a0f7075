"""Segment rules and site profiles: built-in defaults, and loaders for the tables that override them."""
