"""Column expressions and executor-side array helpers.

The expression builders take column names or SQL fragments and return a `Column`.
"""
