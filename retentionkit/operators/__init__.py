"""Reusable domain operators: lazy DataFrame transforms over curated tables."""
