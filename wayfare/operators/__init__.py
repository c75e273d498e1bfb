"""Operators: lazy DataFrame-to-DataFrame functions over the travel tables."""
