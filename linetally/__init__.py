"""linetally: batch and streaming analytics over raw landed text lines, on Spark.

The library turns line tables (one row per delivered line of a text file)
into results for four kinds of data:

* a text corpus  -> numeronym statistics (``operators.numeronyms``)
* a movie CSV catalogue -> runtime per country, highly rated genres per year
  (``operators.movies``)
* DNA sequence lines -> k-mer counts and sequence checks (``operators.sequences``)
* a probabilistic edge list -> expected vertex degrees and derived graph
  statistics (``operators.graph``, ``operators.components``)

Every operator is a lazy ``DataFrame -> DataFrame`` function built from
Spark's built-in column expressions, so Catalyst prunes columns, pushes
filters into the parquet scan and plans partial (map-side) aggregation.
``plans`` binds operators to the stored tables, ``streaming`` keeps the
main results current over a growing landing folder, and ``sources`` reads
and writes tables and text files.
"""

__version__ = "0.1.0"
