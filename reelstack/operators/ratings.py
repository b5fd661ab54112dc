"""Rating validation, de-duplication, labels and per-key counts.

Every feature and embedding job starts from the same set of valid ratings:
the distinct rows whose rating is a half star from 0.5 to 5.0 and whose
timestamp is an epoch second in [0, 10^10). Repeated deliveries collapse to one
row; re-ratings at another time or with another score stay separate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstack.functions.columns import like_label, valid_rating, valid_timestamp

RATING_KEY = ["userId", "movieId", "rating", "timestamp"]

PROBLEMS = [
    "null_rating",
    "bad_rating",
    "null_timestamp",
    "bad_timestamp",
    "repeated_row",
    "unknown_movie",
    "valid",
]


def is_valid(df_rating: str = "rating", df_ts: str = "timestamp"):
    return valid_rating(df_rating) & valid_timestamp(df_ts)


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Distinct valid rating rows (the set every job starts from).

    The filter reaches the Parquet scan; the de-duplication is a partial
    aggregate, so repeated rows are dropped map-side before the shuffle.
    """
    return ratings.select(*RATING_KEY).where(is_valid()).dropDuplicates(RATING_KEY)


def invalid_reason() -> F.Column:
    """First validity problem of a row, NULL for a valid row."""
    r, t = F.col("rating"), F.col("timestamp")
    return (
        F.when(r.isNull(), F.lit("null_rating"))
        .when(~valid_rating(r), F.lit("bad_rating"))
        .when(t.isNull(), F.lit("null_timestamp"))
        .when(~valid_timestamp(t), F.lit("bad_timestamp"))
    )


def quarantined_ratings(ratings: DataFrame) -> DataFrame:
    """Invalid rating rows with the reason they were rejected."""
    return (
        ratings.select(*RATING_KEY)
        .withColumn("reason", invalid_reason())
        .where(F.col("reason").isNotNull())
    )


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """The clean rating table: distinct valid rows plus the like label."""
    return valid_ratings(ratings).withColumn("label", like_label())


def quality_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Row counts per validity problem over all rating rows, repeats included.

    One aggregate groups identical rows (NULLs equal), which yields repeats and
    the distinct valid count; the movie check joins the grouped rows to the
    catalog keys once.
    """
    grouped = ratings.groupBy(*RATING_KEY).agg(F.count(F.lit(1)).alias("n"))
    known = movies.select("movieId").distinct().withColumn("_known", F.lit(True))
    tagged = grouped.join(known, "movieId", "left")
    r, t, n = F.col("rating"), F.col("timestamp"), F.col("n")
    bad_r = r.isNotNull() & ~valid_rating(r)
    bad_t = t.isNotNull() & ~valid_timestamp(t)
    valid = valid_rating(r) & valid_timestamp(t)
    counts = tagged.agg(
        F.sum(n).alias("_total"),
        F.sum(F.when(r.isNull(), n).otherwise(0)).alias("null_rating"),
        F.sum(F.when(bad_r, n).otherwise(0)).alias("bad_rating"),
        F.sum(F.when(t.isNull(), n).otherwise(0)).alias("null_timestamp"),
        F.sum(F.when(bad_t, n).otherwise(0)).alias("bad_timestamp"),
        F.sum(n - 1).alias("repeated_row"),
        F.sum(F.when(F.col("_known").isNull(), n).otherwise(0)).alias("unknown_movie"),
        F.count(F.when(valid, F.lit(1))).alias("valid"),
    )
    stack = "stack({}, {}) as (problem, rows)".format(
        len(PROBLEMS), ", ".join(f"'{p}', cast(coalesce({p}, 0) as bigint)" for p in PROBLEMS)
    )
    return counts.selectExpr("_total", stack).select(
        "problem",
        "rows",
        F.when(F.col("_total") > 0, F.col("rows") / F.col("_total")).alias("share"),
    )


def movie_popularity(valid: DataFrame) -> DataFrame:
    """Per movie: number of valid ratings and their share of all valid ratings."""
    counts = valid.groupBy("movieId").agg(F.count(F.lit(1)).alias("movie_cnt"))
    total = counts.select(F.sum("movie_cnt")).scalar()
    return counts.select(
        "movieId", "movie_cnt", (F.col("movie_cnt") / total).alias("Percentage")
    )


def rating_labels(valid: DataFrame) -> DataFrame:
    """Every valid rating with its like label and its movie's popularity.

    The popularity table has one row per movie and is joined once; adaptive
    execution broadcasts it when its measured size allows and otherwise splits
    skewed movie partitions of the sort-merge join.
    """
    pop = movie_popularity(valid)
    return valid.withColumn("label", like_label()).join(pop, "movieId", "left").select(
        "userId", "movieId", "rating", "timestamp", "label", "movie_cnt", "Percentage"
    )


def user_rating_totals(valid: DataFrame) -> DataFrame:
    """Every valid rating with its user's number of valid ratings.

    Counted with a partial aggregate and joined back, rather than a window over
    the user, so a bulk-import account never lands whole in one task.
    """
    totals = valid.groupBy("userId").agg(F.count(F.lit(1)).alias("user_total"))
    return valid.join(totals, "userId").select(*RATING_KEY, "user_total")


def most_rated_movies(valid: DataFrame, movies: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most rated movies with title and share of valid ratings."""
    pop = movie_popularity(valid)
    top = pop.orderBy(F.col("movie_cnt").desc(), F.col("movieId").asc()).limit(k)
    titles = movies.select("movieId", "title")
    ranked = top.join(titles, "movieId", "left")
    return ranked.select(
        F.row_number()
        .over(
            _global_order_window(F.col("movie_cnt").desc(), F.col("movieId").asc())
        )
        .cast("int")
        .alias("rank"),
        "movieId",
        "title",
        "movie_cnt",
        F.round("Percentage", 6).alias("Percentage"),
    )


def _global_order_window(*order):
    from pyspark.sql import Window

    # Applied only to the ``k`` rows left after the limit, never to a full table.
    return Window.orderBy(*order)
