"""Laws of the queries whose output is not fixed row by row: sampling, the
approximate boundary, walks, learned vectors, hashing, encoders saved and
reloaded, the sample job, file ingest and the restartable streams."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from reelstack.operators import ratings as R
from reelstack.plans import (
    catalog_jobs,
    ratings_jobs,
    stream_jobs,
)
from reelstack.sources import tables


def test_clean_table_matches_quality_report(spark, odd):
    first = ratings_jobs.ratings_clean_table(spark, odd).count()
    report = {r["problem"]: r["rows"] for r in ratings_jobs.ratings_quality_report(spark, odd).collect()}
    assert first == report["valid"]
    assert set(report) == set(R.PROBLEMS)
    assert ratings_jobs.ratings_clean_table(spark, odd).count() == first


def test_rating_encoders_reload_and_laws(spark, sf001, scratch_dir):
    out = catalog_jobs.movie_rating_encoders_job(spark, sf001, scratch_dir + "/enc").collect()
    assert out and all(0.0 <= r["ScaledAvgRating"] <= 1.0 for r in out)
    pairs = sorted((r["ratingCnt"], r["ratingCntBucket"]) for r in out)
    assert all(a[1] <= b[1] for a, b in zip(pairs, pairs[1:]))
    assert len({b for _, b in pairs}) <= 100 and pairs[0][1] in (0, 1)


def test_genre_index_reloads_saved_model(spark, sf001, scratch_dir):
    path = scratch_dir + "/genre_index"
    first = {r["genre"]: r["genreIndex"] for r in catalog_jobs.genre_string_index_job(spark, sf001, path).collect()}
    assert os.path.isdir(path)
    second = {r["genre"]: r["genreIndex"] for r in catalog_jobs.genre_string_index_job(spark, sf001, path).collect()}
    assert first == second


def test_file_ingest_counts_are_consistent(spark, odd, scratch_dir):
    root = scratch_dir + "/ingest"
    valid = ratings_jobs.ratings_file_ingest_job(
        spark, odd, root + "/ratings", root + "/quarantine", root + "/counts"
    )
    counts = spark.read.parquet(root + "/counts").agg(
        F.sum("valid"), F.sum("skipped"), F.sum("rejected")
    ).first()
    total = tables.read_rating_files(spark, odd).count()
    assert counts[0] == valid.count()
    assert counts[0] + counts[1] + counts[2] == total
    assert spark.read.parquet(root + "/quarantine").count() == counts[2]


def test_stream_resume_does_not_recount(spark, sf0001, scratch_dir):
    root = scratch_dir + "/stream"
    first = {(r["batch_start"], r["word"]): r["count"]
             for r in stream_jobs.stream_batch_word_counts_run(spark, sf0001, root).collect()}
    second = {(r["batch_start"], r["word"]): r["count"]
              for r in stream_jobs.stream_batch_word_counts_run(spark, sf0001, root).collect()}
    assert first == second
    lines = tables.read_feed_lines(spark, sf0001).dropDuplicates(["line_id", "received_at"])
    tokens = lines.select(F.size(F.split("value", " ", -1)).alias("n")).agg(F.sum("n")).first()[0]
    assert sum(first.values()) == tokens
    totals = stream_jobs.stream_total_word_counts_run(spark, sf0001, scratch_dir + "/totals")
    assert totals.agg(F.sum("count")).first()[0] == tokens
