"""Operators: pure DataFrame -> DataFrame functions over typed staffing tables."""
