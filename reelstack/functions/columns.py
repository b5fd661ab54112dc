"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted star values: half steps from 0.5 to 5.0.
VALID_STARS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

# Epoch-second timestamps below this bound; 13-digit millisecond times are invalid.
TIMESTAMP_LIMIT = 10_000_000_000

# A rating above this many stars is a like.
LIKE_THRESHOLD = 3.0

# Release year used when the title carries none.
DEFAULT_RELEASE_YEAR = 1990

# White space that the catalog cleaning trims: space, tab, carriage return, line feed.
_WS = "[ \\t\\r\\n]"


def valid_rating(rating: str | Column = "rating") -> Column:
    return F.col(rating).isin(VALID_STARS) if isinstance(rating, str) else rating.isin(VALID_STARS)


def valid_timestamp(ts: str | Column = "timestamp") -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return c.isNotNull() & (c >= F.lit(0)) & (c < F.lit(TIMESTAMP_LIMIT))


def like_label(rating: str | Column = "rating", threshold: float = LIKE_THRESHOLD) -> Column:
    """1 for a like (rating above ``threshold``), else 0; NULL ratings give 0."""
    c = F.col(rating) if isinstance(rating, str) else rating
    return F.when(c > F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")


def trim_ws(c: Column) -> Column:
    """Trim spaces, tabs, carriage returns and line feeds from both ends."""
    return F.regexp_replace(c, f"^{_WS}+|{_WS}+$", "")


def release_year(title: str | Column = "title") -> Column:
    """Year from a title ending in ``(YYYY)``: the four characters before the
    trimmed title's last one; the default year when the title is NULL, shorter
    than six characters, or those four are not digits."""
    t = trim_ws(F.col(title) if isinstance(title, str) else title)
    four = F.substring(t, -5, 4)
    ok = t.isNotNull() & (F.length(t) >= 6) & four.rlike("^[0-9]{4}$")
    return F.when(ok, four.cast("int")).otherwise(F.lit(DEFAULT_RELEASE_YEAR)).cast("int")


def clean_title(title: str | Column = "title") -> Column:
    """Trimmed title with a trailing ``(YYYY)`` removed and trimmed again."""
    t = trim_ws(F.col(title) if isinstance(title, str) else title)
    return F.when(
        t.rlike("\\([0-9]{4}\\)$"), trim_ws(F.regexp_replace(t, "\\([0-9]{4}\\)$", ""))
    ).otherwise(t)


def genre_tokens(genres: str | Column = "genres") -> Column:
    """Pipe-joined genres as an array: pieces trimmed, empty ones dropped,
    order, case and repeats kept. NULL genres give an empty array."""
    g = F.col(genres) if isinstance(genres, str) else genres
    pieces = F.transform(F.split(g, "\\|"), lambda x: trim_ws(x))
    toks = F.filter(pieces, lambda x: F.length(x) > 0)
    return F.coalesce(toks, F.array().cast("array<string>"))


def round_half_even_binary(x: str | Column, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, ties to even on the exact binary value
    (2.675 gives 2.67, 3.125 gives 3.12), returned as a double."""
    c = F.col(x) if isinstance(x, str) else x
    return F.regexp_replace(F.format_number(c, digits), ",", "").cast("double")


def seeded_unit_draw(seed: int, *cols: str | Column) -> Column:
    """A repeatable draw in [0, 1) from the seed and the given values only,
    independent of partitioning and row order."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    # Keep 53 bits so the quotient is exact in double precision.
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def seeded_index(seed: int, modulus: Column, *cols: str | Column) -> Column:
    """A repeatable integer draw in [0, modulus)."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, modulus)


def exact_sample_stddev(x: str | Column) -> Column:
    """Sample standard deviation aggregate for values on a 0.25 grid (half-star
    ratings), computed from exact decimal sums so the result is the correctly
    rounded deviation whatever the group size; NULL below two values."""
    c = F.col(x) if isinstance(x, str) else x
    d = c.cast("decimal(30,2)")
    n = F.count(c)
    s1 = F.sum(d)
    s2 = F.sum(d * d)
    num = (n.cast("decimal(20,0)") * s2 - s1 * s1).cast("double")
    var = num / (n.cast("double") * (n - F.lit(1)).cast("double"))
    return F.when(n >= 2, F.sqrt(F.greatest(var, F.lit(0.0))))
