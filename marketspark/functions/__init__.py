"""Reusable column expressions and window helpers."""
