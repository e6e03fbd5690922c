"""Column expressions that clean platform text into typed values.

Every function here returns a ``Column`` built only from Spark SQL built-ins,
so the work stays inside whole-stage code generation.
"""
