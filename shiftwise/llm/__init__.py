"""Preparing text for language-model training: filtering, cleaning, linking, mixing and encoding.

Every operator takes the columns it needs by name and ignores all others, so a
table may carry extra columns of any name. Outputs hold only the columns that
the operator's docstring lists. Nothing outside this subpackage imports it.
"""
