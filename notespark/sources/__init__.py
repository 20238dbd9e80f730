"""Readers for notes and side tables."""
