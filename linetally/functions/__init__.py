"""Column expressions shared by the operators.

Each helper returns a ``Column`` made only of Spark built-in functions, so
it runs inside whole-stage code generation on the executors.
"""
