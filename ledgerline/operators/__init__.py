"""Stateless and stateful operators over transaction frames.

Every operator takes a DataFrame and returns a DataFrame, works the same on a
batch table and on a stream unless its docstring says otherwise, and composes
with ``DataFrame.transform``.
"""
