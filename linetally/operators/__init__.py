"""Table-level operators: lazy ``DataFrame -> DataFrame`` functions.

They chain with ``DataFrame.transform`` and keep to built-in Spark
expressions, so each result is one optimizable logical plan.
"""
