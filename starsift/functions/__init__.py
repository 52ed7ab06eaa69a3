"""Column expressions and executor-side helpers for processing Arrow batches.

Parameters typed ``str`` accept a column name or any SQL expression. Longer expressions are written in SQL, which
needs a single JVM call where a chain of ``Column`` operators would need hundreds.
"""
