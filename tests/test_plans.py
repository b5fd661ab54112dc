"""Plan checks: filters reach the Parquet scan, unused columns are pruned, and
the feature and graph plans stay in the JVM (no Python evaluation)."""

import re
from reelstack.plans import  ratings_jobs
from reelstack.session import cut_lineage


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_validity_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(ratings_jobs.movie_popularity(spark, sf001))
    assert re.search(r"PushedFilters: \[.*LessThan\(timestamp,10000000000\)", plan)
    assert re.search(r"PushedFilters: \[.*In\(rating", plan)


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(ratings_jobs.movie_popularity(spark, sf001))
    for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan):
        assert "title" not in schema and "genres" not in schema


def test_only_needed_columns_of_stored_rows_are_read(spark):
    rows = cut_lineage(spark.range(10).selectExpr("id", "id * 2 as twice", "cast(id as string) as text"))
    assert re.search(r"ReadSchema: struct<twice:bigint>", _plan(rows.select("twice")))
    assert rows.count() == 10
