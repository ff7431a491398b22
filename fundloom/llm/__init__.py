"""Operators that turn a raw text corpus into training data for language models.

All operators follow three conventions. Each reads only the columns it needs, so extra input columns never collide
with internal ones. Rows with a null id cannot be referenced and are dropped. Empty input produces empty output.
"""
