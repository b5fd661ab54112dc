"""Feature encoders: genre vocabularies and indices, multi-hot and one-hot
encodings, quantile buckets and min-max scaling.

Vocabularies are tiny next to the facts (tens of genres), so once fitted they
are applied as a projection with a literal array instead of a join; their
size is checked before they are inlined. Fitted encoders are MLlib models that
can be saved and reloaded.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    MinMaxScaler,
    QuantileDiscretizer,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstack.functions.columns import genre_tokens
from reelstack.operators.items import genre_frequencies

# Largest vocabulary inlined into a plan as a literal array.
MAX_INLINE_VOCABULARY = 100_000


def _check_vocabulary(labels: list[str]) -> list[str]:
    if len(labels) > MAX_INLINE_VOCABULARY:
        raise ValueError(
            f"vocabulary of {len(labels)} tokens is too large to inline; join it instead"
        )
    return labels


# ---------------------------------------------------------------- vocabularies


def genre_vocabulary(movies: DataFrame) -> DataFrame:
    """Distinct genre tokens in code-point order with 0-based positions and the
    vocabulary size. The distinct set is small, so the final ordering window
    runs over the vocabulary only."""
    distinct = movies.select(F.explode(genre_tokens("genres")).alias("genre")).distinct()
    size = distinct.select(F.count(F.lit(1)).cast("int")).scalar()
    # Window over the distinct vocabulary (tens of rows), never over facts.
    w = Window.orderBy("genre")
    return distinct.select(
        "genre",
        (F.row_number().over(w) - 1).cast("int").alias("position"),
        size.alias("vocab_size"),
    )


def sorted_vocabulary(movies: DataFrame) -> list[str]:
    """The alphabetical genre vocabulary as a Python list (bounded size)."""
    row = (
        movies.select(F.explode(genre_tokens("genres")).alias("g"))
        .agg(F.sort_array(F.collect_set("g")).alias("v"))
        .first()
    )
    return _check_vocabulary(list(row["v"] or []))


def fit_genre_indexer(movies: DataFrame) -> StringIndexerModel:
    """Index genre tokens by descending frequency over all occurrences, ties
    by ascending code points (the most frequent token gets 0)."""
    occ = movies.select(F.explode(genre_tokens("genres")).alias("genre"))
    return StringIndexer(
        inputCol="genre",
        outputCol="genreIndex",
        stringOrderType="frequencyDesc",
        handleInvalid="keep",
    ).fit(occ)


def load_or_fit_genre_indexer(movies: DataFrame, path: str | None) -> StringIndexerModel:
    """Reload a saved genre index when present; otherwise fit and save it.

    The index is fitted anew when the movies have genres that it lacks. A folder
    that exists but cannot be read raises, so a passing fault replaces nothing.
    """
    if path:
        hadoop = movies.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/metadata")
        files = hadoop.getFileSystem(movies.sparkSession.sparkContext._jsc.hadoopConfiguration())
        if files.exists(hadoop):
            model = StringIndexerModel.load(path)
            if set(sorted_vocabulary(movies)) <= set(model.labelsArray[0]):
                return model
    model = fit_genre_indexer(movies)
    if path:
        model.write().overwrite().save(path)
    return model


def genre_columns(genres: list[str]) -> dict[str, str]:
    """A column name ``genre_<name>`` for each genre. Spark's column names ignore case, so
    of genres that differ only in case, all but the first in code-point order get a
    number: ``genre_Drama``, ``genre_drama_2``."""
    names, used = {}, set()
    for genre in sorted(genres):
        name, number = f"genre_{genre}", 1
        while name.lower() in used:
            number += 1
            name = f"genre_{genre}_{number}"
        used.add(name.lower())
        names[genre] = name
    return names


def movie_genre_counts(movies: DataFrame, genres: list[str]) -> DataFrame:
    """movieId and a column for each given genre (see :func:`genre_columns`): how often the
    movie lists it. Movies without genres have zeros."""
    tokens, names = genre_tokens("genres"), genre_columns(genres)
    return movies.select(
        "movieId",
        *[
            (F.size(tokens) - F.size(F.array_remove(tokens, g))).alias(names[g])
            for g in genres
        ],
    )


def genre_string_index(movies: DataFrame, model: StringIndexerModel) -> DataFrame:
    """One row per token with its index and occurrence count."""
    labels = _check_vocabulary(list(model.labelsArray[0]))
    lab = F.array(*[F.lit(x) for x in labels])
    return genre_frequencies(movies).select(
        "genre",
        (F.array_position(lab, F.col("genre")) - 1).cast("int").alias("genreIndex"),
        "frequency",
    )


# ---------------------------------------------------------------- multi-hot


def _indices_of(tokens: F.Column, labels: list[str]) -> F.Column:
    lab = F.array(*[F.lit(x) for x in labels]) if labels else F.array().cast("array<string>")
    idx = F.transform(tokens, lambda t: (F.array_position(lab, t) - 1).cast("int"))
    return F.sort_array(F.array_distinct(F.filter(idx, lambda i: i >= 0)))


def movie_genre_multihot(movies: DataFrame, model: StringIndexerModel) -> DataFrame:
    """Multi-hot index sets under the frequency-ordered index; movies with no
    token are left out. IndexSize is the vector width."""
    labels = _check_vocabulary(list(model.labelsArray[0]))
    toks = genre_tokens("genres")
    return movies.where(F.size(toks) > 0).select(
        "movieId",
        _indices_of(toks, labels).alias("genreIndices"),
        F.lit(len(labels)).cast("int").alias("IndexSize"),
    )


def movie_genre_multihot_alpha(movies: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Multi-hot positions over the alphabetical vocabulary for every movie;
    NULL positions when the movie has no token."""
    toks = genre_tokens("genres")
    return movies.select(
        "movieId",
        "title",
        F.when(F.size(toks) > 0, _indices_of(toks, vocabulary)).alias("genre_positions"),
        F.lit(len(vocabulary)).cast("int").alias("vocab_size"),
    )


# ---------------------------------------------------------------- one-hot


def movie_id_onehot(movies: DataFrame) -> DataFrame:
    """The id itself is the one-hot index; the width is the largest id + 1."""
    width = movies.select(F.max("movieId") + 1).scalar()
    return movies.select(
        "movieId", F.col("movieId").alias("hot_index"), width.cast("bigint").alias("width")
    )


# ---------------------------------------------------------------- exact buckets and scaling


def exact_quantile_buckets(
    df: DataFrame, value_col: str, out_col: str, num_buckets: int = 100
) -> DataFrame:
    """Exact quantile buckets: split point q_i (i = 1..num_buckets-1) is the
    smallest value with at least i/num_buckets of the rows at or below it;
    equal splits merge; the bucket is the number of distinct splits <= value.

    Works on the value histogram (one row per distinct value): a value is a
    split when its cumulative share crosses at least one level, and its bucket
    is the running count of splits. The small bucket table joins back on the
    value, so no task ever sees more than the histogram.
    """
    b = num_buckets
    hist = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_n"))
    n = hist.select(F.sum("_n")).scalar()
    # One row per distinct value, far fewer than the rows.
    upto = Window.orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("_cum", F.sum("_n").over(upto))
    prev = F.col("_cum") - F.col("_n")
    top_level = F.least(F.floor(F.col("_cum") * F.lit(b) / n), F.lit(b - 1))
    first_level = F.floor(prev * F.lit(b) / n) + F.lit(1)
    flagged = cum.withColumn("_split", F.when(top_level >= first_level, 1).otherwise(0))
    buckets = flagged.select(
        value_col, F.sum("_split").over(upto).cast("int").alias(out_col)
    )
    return df.join(buckets, value_col, "left")


def min_max_scaled(df: DataFrame, value_col: str, out_col: str) -> DataFrame:
    """(x - min) / (max - min) over the table; 0.5 when max equals min."""
    lo = df.select(F.min(value_col)).scalar()
    hi = df.select(F.max(value_col)).scalar()
    x = F.col(value_col)
    return df.withColumn(
        out_col, F.when(hi == lo, F.lit(0.5)).otherwise((x - lo) / (hi - lo))
    )


# ---------------------------------------------------------------- fitted pipeline


def rating_encoder_pipeline(num_buckets: int = 100, relative_error: float = 0.001) -> Pipeline:
    """Bucket ``ratingCnt`` into quantile buckets and min-max scale
    ``AvgRating``; both steps are fitted MLlib stages."""
    return Pipeline(
        stages=[
            QuantileDiscretizer(
                numBuckets=num_buckets,
                inputCol="ratingCnt",
                outputCol="_bucket",
                relativeError=relative_error,
            ),
            VectorAssembler(inputCols=["AvgRating"], outputCol="_avg_vec"),
            MinMaxScaler(inputCol="_avg_vec", outputCol="_scaled_vec"),
        ]
    )


def apply_rating_encoders(model: PipelineModel, moments: DataFrame) -> DataFrame:
    out = model.transform(moments)
    return out.select(
        "movieId",
        "AvgRating",
        "RatingVar",
        "ratingCnt",
        F.col("_bucket").cast("int").alias("ratingCntBucket"),
        vector_to_array("_scaled_vec")[0].alias("ScaledAvgRating"),
    )
