"""Hand-made cases with exact expected values for the core operators."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import types as T

from reelstack.functions.columns import (
    like_label,
    release_year,
    round_half_even_binary,
)
from reelstack.operators import encoders as E
from reelstack.operators import history as H
from reelstack.operators import items as I
from reelstack.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA


def ratings_df(spark, rows):
    return spark.createDataFrame(rows, RATINGS_SCHEMA)


def movies_df(spark, rows):
    return spark.createDataFrame(rows, MOVIES_SCHEMA)


def test_like_label(spark):
    df = spark.createDataFrame([(3.0,), (3.5,), (None,)], "rating double")
    assert [r[0] for r in df.select(like_label()).collect()] == [0, 1, 0]


def test_release_year(spark):
    titles = ["Some Film (1995) ", "Up", None, "No year here", "\tSpan (1999-2001)\r\n"]
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    assert [r[0] for r in df.select(release_year("title")).collect()] == [
        1995, 1990, 1990, 1990, 2001
    ]


def test_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(3.125,), (2.675,), (0.125,)], "x double")
    assert [r[0] for r in df.select(round_half_even_binary("x")).collect()] == [3.12, 2.67, 0.12]


def test_single_genre_leaves_slots_empty(spark):
    movies = movies_df(spark, [(1, "A (2000)", "Drama")])
    valid = ratings_df(spark, [(1, 1, 4.0, 100)])
    prof = I.movie_profiles(movies, valid).first()
    assert prof["movieGenre1"] == "Drama" and prof["movieGenre2"] is None
    assert prof["movieGenre3"] is None and prof["genres_cnt"] == 1


def test_single_rating_deviation_is_zero(spark):
    stats = I.movie_rating_stats(ratings_df(spark, [(1, 7, 4.0, 10)])).first()
    assert stats["movieStdRating"] == 0.0 and stats["movieRatingCount"] == 1


def test_genres_are_counted_in_short_stretches(monkeypatch):
    lengths, plain = [], H.most_frequent
    monkeypatch.setattr(H, "most_frequent", lambda *args: lengths.append(len(args[3])) or plain(*args))
    lists = pa.array([["a", "b"] if i % 3 else ["c"] for i in range(5_000)])
    starts = np.maximum(np.arange(5_000) - 100, 0)
    found = H.History(tokens="genres")._frequent(lists, np.ones(5_000, bool), starts, 0)
    assert max(lengths) <= 1_000 and sum(lengths) == 5_000
    assert [column[4_999].as_py() for column in found] == ["a", "b", "c", None, None]


def test_one_hot_width(spark):
    out = E.movie_id_onehot(movies_df(spark, [(1, "a", None), (5, "b", None)])).collect()
    assert {r["width"] for r in out} == {6}


def test_string_index_frequency_then_alphabetical(spark):
    movies = movies_df(spark, [(1, "x", "b|a"), (2, "y", "c|c")])
    model = E.fit_genre_indexer(movies)
    idx = {r["genre"]: r["genreIndex"] for r in E.genre_string_index(movies, model).collect()}
    assert idx == {"c": 0, "a": 1, "b": 2}


def test_exact_quantile_buckets(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 11)], "v long")
    out = {r["v"]: r["b"] for r in E.exact_quantile_buckets(df, "v", "b", 4).collect()}
    assert out == {1: 0, 2: 0, 3: 1, 4: 1, 5: 2, 6: 2, 7: 2, 8: 3, 9: 3, 10: 3}


def test_min_max_constant_column(spark):
    df = spark.createDataFrame([(1, 3.0), (2, 3.0)], "id int, a double")
    assert {r["s"] for r in E.min_max_scaled(df, "a", "s").collect()} == {0.5}


def test_per_second_word_counts_restart_each_batch(spark):
    from reelstack.streaming.word_counts import batch_word_counts
    import datetime as dt

    t0 = dt.datetime(2024, 12, 25, 0, 0, 1)
    t1 = dt.datetime(2024, 12, 25, 0, 0, 2)
    lines = spark.createDataFrame(
        [(1, t0, t0, "a  a"), (2, t1, t1, "a")],
        T.StructType(
            [T.StructField("line_id", T.LongType()), T.StructField("sent_at", T.TimestampType()),
             T.StructField("received_at", T.TimestampType()), T.StructField("value", T.StringType())]
        ),
    )
    got = {(r["batch_start"], r["word"]): r["count"] for r in batch_word_counts(lines).collect()}
    assert got == {(t0, "a"): 2, (t0, ""): 1, (t1, "a"): 1}


def test_genre_counts_keep_repeats_and_zeros(spark):
    from reelstack.operators.encoders import movie_genre_counts

    movies = spark.createDataFrame(
        [(1, "A", "War|Drama|War"), (2, "B", None)], "movieId long, title string, genres string"
    )
    got = {tuple(r) for r in movie_genre_counts(movies, ["Drama", "War"]).collect()}
    assert got == {(1, 1, 2), (2, 0, 0)}
