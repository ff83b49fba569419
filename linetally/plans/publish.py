"""Publishing the results of all six historical analyses as text files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.plans import corpus, genome, graph, movies
from linetally.session import new_run_folder
from linetally.sources.writers import numbered_lines, write_kv

# each analysis with the columns of its result that are the key and the value of a line
ANALYSES = (
    (corpus.numeronym_count_job, "numeronym", "n"),
    (movies.movie_runtime_country_job, "country", "total_runtime"),
    (movies.movie_genre_year_job, "year_genre", "n"),
    (genome.dna_kmer_count_job, "kmer", "n"),
    (graph.graph_expected_degree_job, "vertex", "degree"),
    (graph.graph_above_mean_job, "vertex", "degree"),
)


def publish_result_files(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """``job, line_no, result_key, value`` of every line published.

    Each result replaces the folder ``<output>/<job>`` with one file of
    ``key<TAB>value`` lines in key order.  Without ``output`` they go to a new
    folder below the checkpoint folder.
    """
    output = output or new_run_folder(spark, "published-results")
    published = []
    for analysis, key, value in ANALYSES:
        job = analysis.__name__
        lines = numbered_lines(analysis(spark, root).select(key, value), key)
        write_kv(lines, f"{output}/{job}", key, value, single_file=True)
        published.append(lines.select(F.lit(job).alias("job"), "line_no", F.col(key).cast("string").alias("result_key"),
                                      F.col(value).cast("double").alias("value")))
    return reduce(DataFrame.unionAll, published)
