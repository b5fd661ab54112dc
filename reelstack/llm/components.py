"""Connected components of a link table, without collecting it anywhere.

Every task first joins its own links by union-find, which leaves a forest. The
forests are then merged in rounds: every node points its neighbours at the smallest
node it knows, until nothing changes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstack.llm.text import stored


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch's links by links to the smallest node of each group."""
    for batch in batches:
        parent: dict = {}

        def root(x, parent=parent):
            while parent.setdefault(x, x) != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
        pairs = [(x, root(x)) for x in parent if root(x) != x]
        yield pa.RecordBatch.from_pydict(
            {
                "a": pa.array([x for x, _ in pairs], batch.schema.field("a").type),
                "b": pa.array([y for _, y in pairs], batch.schema.field("b").type),
            }
        )


def _pointed(links: DataFrame) -> DataFrame:
    """Point each node's larger neighbours, then its smaller ones, at the smallest."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    larger = (
        both.join(least, "a")
        .where("b > a")
        .select(F.col("b").alias("a"), F.expr("least(a, least)").alias("b"))
        .distinct()
    )
    least = larger.groupBy("a").agg(F.min("b").alias("least"))
    others = larger.join(least, "a").where("b != least").selectExpr("b as a", "least as b")
    return others.unionByName(least.selectExpr("a", "least as b")).distinct()


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the ``a``-``b`` links; root is the smallest
    node of its component, and roots themselves are left out."""
    kind = links.schema["a"].dataType.simpleString()
    links = stored(
        links.where("a != b").mapInArrow(_forest, f"a {kind}, b {kind}").distinct(), "links"
    )
    state = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state or mark[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = mark
        links = stored(_pointed(links), "links")
