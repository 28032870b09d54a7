"""Column expressions: the per-row rules of the engine, as native Spark functions.

Everything here returns a ``Column`` and runs inside whole-stage code generation; no
Python runs per row.
"""
