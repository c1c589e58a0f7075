"""Simple, easy-to-verify Python reference implementations for results that can't be expressed in SQL."""
