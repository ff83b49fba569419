"""Queries over the stored tables.

Each public function takes ``(spark, root)``, where ``root`` is the folder
holding the raw tables, reads what it needs and returns a lazy DataFrame.
Keyword arguments carry the parameters; jobs that also produce files take
the output paths as keyword arguments.
"""
