"""Movie catalogue operators: hand-made CSV lines, SQL comparison, laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linetally.operators import movies as mv
from linetally.plans import movies as plans
from linetally.plans.sql import load
from tests.compare import assert_rows, assert_same_as_sql

# made-up catalogue lines for the tests: a header, quoted fields, empty and bad values
CSV = [
    "imdbID,title,year,runtime,genre,c5,rating,c7,country",
    '1,Alpha,1994,142 min,"Crime, Drama",x,9.3,x,USA',
    '2,"Beta, The",1994,100 min,Drama,x,8.0,x,"USA, UK"',
    "3,Gamma,2001,1 h 30 min,Comedy,x,8.1,x,France",
    "4,Delta,2001,N/A,Comedy,x,8.5,x,France",
    '5,Epsilon,2001,80 min,Drama,x,N/A,x,"UK, ,"',
    "6,Zeta,2001,,Drama,x,9.0,x,USA",
    "7,Eta,1951,60 min, ,x,8.2,x,Italy",
    '8,Theta,2010,70 min,"Drama,Drama,",x,8.4,x,"Italy,Italy"',
    "9,Iota,2010,50 min,War,,7.0,1200,Spain,English",
    "10,Kappa,2010,10 min,War,x,NaN,x,Peru",
    "imdbID2,Lambda,2010,10 min,War,x,9.9,x,Peru",
]


@pytest.fixture
def lines(spark):
    return spark.createDataFrame([(i, f"f{i % 2}", line) for i, line in enumerate(CSV)],
                                 "line_id long, file_name string, line string")


def test_runtime_by_country(lines):
    assert_rows(mv.runtime_by_country(mv.load_movies(lines)),
                [("English", 50), ("France", 130), ("Italy", 200), ("Peru", 10), ("UK", 180), ("USA", 242)])


def test_year_genre_counts(lines):
    assert_rows(mv.year_genre_counts(mv.load_movies(lines)),
                [("1951_", 1), ("1994_Crime", 1), ("1994_Drama", 1), ("2001_Comedy", 2),
                 ("2010_Drama", 2), ("2010_War", 1)])


def test_rejects(lines):
    assert_rows(mv.movie_rejects(lines).select("line_id", "reason"),
                [(4, "bad_runtime"), (5, "bad_rating"), (6, "too_few_fields")])


def test_odd_quotes_and_doubled_quotes(spark):
    rows = [
        (1, 'zz0,t,1999,90 min,Drama,x,8.5,x,US"A'),         # every comma has one quote after it
        (4, 'a"b,1,1999,90 min,Drama,x,8.5,x,USA'),          # no quote after any comma
        (2, 'zz1,"Say ""hi"", Bob",2000,95,"Drama,",d,9.1,"1,234","Chad, usa ",en'),
        (3, 'zz2,T,2001,2 h 5 min,",",d,9.0,5,Peru,en'),      # genre field of only a comma
    ]
    df = spark.createDataFrame(rows, "line_id long, line string")
    got = mv.load_movies(df)
    assert_rows(got, [(2, "zz1", "2000", 95, ["Drama"], 9.1, ["Chad", "usa"]),
                      (3, "zz2", "2001", 25, [], 9.0, ["Peru"]),
                      (4, 'a"b', "1999", 90, ["Drama"], 8.5, ["USA"])])
    assert_rows(mv.movie_rejects(df).select("line_id", "reason"), [(1, "too_few_fields")])


def test_rating_syntax(spark):
    ratings = ["8.5", " 9 ", "+8.1", "1e1", "Infinity", "NaN", "inf", "8.5d", "0x10", "", "\"8.5\""]
    rows = [(i, f"id{i},t,2000,90,Drama,d,{r},v,USA") for i, r in enumerate(ratings)]
    got = {r.line_id: r.rating for r in mv.load_movies(spark.createDataFrame(rows, "line_id long, line string")).collect()}
    import math
    assert got[0] == 8.5 and got[1] == 9.0 and got[2] == 8.1 and got[3] == 10.0
    assert got[4] == math.inf and math.isnan(got[5])
    assert all(got[i] is None for i in (6, 7, 8, 10))
    assert 9 not in got  # empty rating field is removed, leaving eight fields


def test_latest_versions_prefers_late_load_then_line_id(spark):
    import datetime as dt
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    rows = [(1, t1, "m,t,2000,90,Drama,d,8.5,v,USA"), (2, t2, "m,t,2001,91,Drama,d,8.6,v,USA"),
            (3, None, "m,t,2002,92,Drama,d,8.7,v,USA"), (4, t1, "n,t,2000,10,War,d,7,v,Peru"),
            (5, t1, "n,t,2003,11,War,d,7,v,Peru"), (5, t1, "n,t,2003,11,War,d,7,v,Peru")]
    df = spark.createDataFrame(rows, "line_id long, loaded_at timestamp, line string")
    got = mv.latest_versions(mv.load_movies(df, keep=("line_id", "loaded_at")))
    assert_rows(got.select("movie_id", "line_id", "year"), [("m", 2, "2001"), ("n", 5, "2003")])


def test_merge_is_idempotent(spark, scratch):
    import datetime as dt
    rows = [(1, dt.datetime(2026, 1, 1), "m,t,2000,90,Drama,d,8.5,v,USA"),
            (2, dt.datetime(2026, 1, 3), "m,t,2001,91,Drama,d,8.6,v,USA")]
    df = mv.load_movies(spark.createDataFrame(rows, "line_id long, loaded_at timestamp, line string"),
                        keep=("line_id", "loaded_at"))
    target = f"{scratch}/catalogue"
    first = plans.merge_latest_versions(spark, df, target).collect()
    second = plans.merge_latest_versions(spark, df, target).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    assert [r.line_id for r in second] == [2]


def test_reject_summary(lines):
    got = mv.reject_summary(lines)
    assert_rows(got, [("f0", "bad_runtime", 1, 5), ("f1", "bad_rating", 1, 5), ("f0", "too_few_fields", 1, 5)])


def test_top_genres_by_year(lines):
    assert_rows(mv.top_genres_by_year(mv.load_movies(lines)),
                [("1951", 1, "", 1), ("1994", 1, "Crime", 1), ("1994", 2, "Drama", 1),
                 ("2001", 1, "Comedy", 2), ("2010", 1, "Drama", 2), ("2010", 2, "War", 1)])


@pytest.mark.parametrize("name", ["movie_runtime_country_job", "movie_genre_year_job"])
def test_jobs_match_sql(spark, sf001, name):
    assert_same_as_sql(getattr(plans, name)(spark, sf001), sf001, load(name))


def test_odd_tables_parse(spark, odd_dir):
    assert plans.movie_catalog_load(spark, odd_dir).count() > 0
    assert plans.movie_duplicate_ids(spark, odd_dir).where(F.col("lines") < 2).count() == 0


def test_country_stats_agree_with_totals(spark, sf001):
    stats = plans.country_runtime_stats(spark, sf001).select("country", "total_runtime")
    assert_rows(stats, [tuple(r) for r in plans.movie_runtime_country_job(spark, sf001).collect()])


def test_quantiles_are_observed_and_close(spark, sf001):
    runtimes = {}
    for r in plans.movie_countries(spark, sf001).collect():
        runtimes.setdefault(r.country, []).append(r.runtime_min)
    import math
    for r in plans.approx_runtime_quantiles_by_country(spark, sf001).collect():
        values = sorted(runtimes[r.country])
        assert r.movies == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            slack = max(1, 0.01 * len(values))
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_write_sorted_by_bytes(spark, sf0001, scratch):
    out = f"{scratch}/runtime"
    plans.movie_runtime_country_job(spark, sf0001, output=out)
    keys = [line.value.split("\t")[0] for line in spark.read.text(out).collect()]
    assert keys == sorted(keys, key=lambda k: k.encode())
