"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; a vector passes it when it lies in the cap around it.
The directions form a random product code: the turned vector is cut into two
blocks with a codebook each, and every pair of codewords is one direction. So
a vector's filters are decoded from two short lists of scores instead of
comparing it with all directions. Each vector's cap is just wide enough for a
fixed number of directions; with one width for all, some vectors would pass
none. The code grows with the number of vectors, which keeps strangers per
filter few.

Vectors of the same label that share a filter meet there and are compared
exactly in double precision. A pair counts in the first filter both pass, so
nothing is counted twice. A crowded filter is cut into blocks, and every pair
of blocks is a cell of its own; no pair is written out.

Equal vectors of a label form one class with a count. A vector without a label,
or that is NULL, zero, or holds NULL or non-finite components, links with nothing.
Repeated rows count as vectors of their own; rows without vec_id stay alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsledger.llm.components import connected_components
from partsledger.llm.store import stored

BLOCKS = 2
# A vector's cap is as wide as it takes to hold this many directions.
FILTERS_PER_VECTOR = 48
# Strangers of its label that a vector meets, over all its filters, on average.
STRANGERS = 16
# Classes in a block of a crowded filter.
BLOCK_ROWS = 1000
SEED = 20240229

PASSED = "id long, label int, filters array<long>"
CELL_ROWS = "id long, links long, nearest long"


def _codewords(size: int) -> int:
    """Codewords per block so that a label of ``size`` vectors meets few strangers."""
    return max(8, round((max(size, 1) * FILTERS_PER_VECTOR**2 / STRANGERS) ** (1 / BLOCKS)))


def _code(dims: int, codewords: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """A random turn of the space, and unit codewords for each block of turned coordinates."""
    draw = np.random.default_rng([SEED, dims, codewords])
    turn = np.linalg.qr(draw.standard_normal((dims, dims)))[0]
    parts = [draw.standard_normal((codewords, len(at))) for at in np.array_split(np.arange(dims), BLOCKS) if len(at)]
    return turn, [p / np.linalg.norm(p, axis=1, keepdims=True) * np.sqrt(p.shape[1]) for p in parts]


def _decode(codewords: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """All filters that each vector passes."""

    def exceeding(scores: list[np.ndarray]) -> np.ndarray:
        order = [np.argsort(-s, kind="stable")[:FILTERS_PER_VECTOR] for s in scores]
        if len(scores) == 1:
            return np.sort(order[0])
        # The n-th best sum takes the i-th and j-th best codeword with i * j <= n.
        ranks = np.arange(1, FILTERS_PER_VECTOR + 1)
        i, j = np.nonzero(ranks[: len(order[0]), None] * ranks[None, : len(order[1])] <= FILTERS_PER_VECTOR)
        first, second = order[0][i], order[1][j]
        best = np.argsort(-(scores[0][first] + scores[1][second]), kind="stable")[:FILTERS_PER_VECTOR]
        return np.sort(first[best] * codewords + second[best])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes: dict = {}
        for batch in batches:
            passed = []
            for vector in batch.column("vector"):
                x = vector.values.to_numpy(zero_copy_only=False).astype(float)
                if len(x) not in codes:
                    codes[len(x)] = _code(len(x), codewords)
                turn, books = codes[len(x)]
                x = turn @ (x / np.abs(x).max())
                parts = np.array_split(x, BLOCKS)[: len(books)]
                scores = [book @ part for book, part in zip(books, parts, strict=True)]
                passed.append(exceeding(scores))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(passed, pa.list_(pa.int64()))], ["id", "label", "filters"])

    return run


def _compare(similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links within each cell of a sorted task: their number per class, and the smallest id each class reaches there."""

    def cell(rows: pa.Table) -> pa.RecordBatch | None:
        ids, counts, blocks, number = (rows.column(c).to_numpy() for c in ("id", "n", "block", "filter"))
        vectors = np.array(rows.column("vector").to_pylist(), float)
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        a, b = np.nonzero(np.triu((vectors @ vectors.T) / (norms[:, None] * norms[None, :]) >= similarity, 1))
        if rows.column("low")[0].as_py() != rows.column("high")[0].as_py():
            across = blocks[a] != blocks[b]
            a, b = a[across], b[across]
        if not len(a):
            return None
        filters = [f.values.to_numpy() for f in rows.column("filters").combine_chunks()]
        first = np.array([np.intersect1d(filters[i], filters[j], assume_unique=True)[0] == number[0] for i, j in zip(a, b, strict=True)])
        links = np.bincount(a[first], counts[b[first]], len(ids)) + np.bincount(b[first], counts[a[first]], len(ids))
        nearest, before = ids.copy(), None
        while before is None or (nearest != before).any():
            before = nearest.copy()
            np.minimum.at(nearest, a, before[b])
            np.minimum.at(nearest, b, before[a])
        linked = np.unique(np.concatenate([a, b]))
        return pa.RecordBatch.from_arrays([pa.array(x[linked]) for x in (ids, links.astype(np.int64), nearest)], ["id", "links", "nearest"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held is not None else table
            keys = [table.column(c).to_numpy() for c in ("label", "dims", "filter", "low", "high")]
            cuts = [0, *(np.flatnonzero(np.any([np.diff(k) != 0 for k in keys], axis=0)) + 1), table.num_rows]
            for start, end in zip(cuts[:-2], cuts[1:-1], strict=True):
                if end - start > 1 and (found := cell(table.slice(start, end - start))):
                    yield found
            held = table.slice(cuts[-2])
        if held is not None and held.num_rows > 1 and (found := cell(held)):
            yield found

    return run


def group_vectors(vectors: DataFrame, similarity: float = 0.93) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors(vec_id, embedding, label)``."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), F.col("label").cast("int").alias("label"))
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    fit = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("fit", F.coalesce(fit, F.lit(False)))
    classes = stored(
        rows.where("fit").groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("n"))
        .withColumn("dims", F.size("vector"))
    )
    largest = classes.groupBy("label", "dims").count().agg(F.max("count")).first()[0] or 0
    passed = stored(classes.select("id", "label", "vector").mapInArrow(_decode(_codewords(largest)), PASSED))
    numbers = passed.select("id", "label", F.explode("filters").alias("filter")).join(classes.select("id", "label", "dims"), ["id", "label"])
    crowds = stored(numbers.groupBy("label", "dims", "filter").count().where("count > 1"))
    parts = F.ceil(F.col("count") / BLOCK_ROWS).cast("int")
    met = (
        numbers.join(crowds, ["label", "dims", "filter"])
        .withColumn("block", F.pmod(F.xxhash64("id"), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select("id", "label", "dims", "filter", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    cells = (
        met.join(classes.drop("dims"), ["id", "label"]).join(passed, ["id", "label"])
        .select("id", "label", "dims", "filter", "block", "low", "high", "n", "vector", "filters")
        .repartition("label", "dims", "filter", "low", "high")
        .sortWithinPartitions("label", "dims", "filter", "low", "high")
    )
    found = stored(cells.mapInArrow(_compare(similarity), CELL_ROWS))
    links = found.groupBy("id").agg(F.sum("links").alias("links")).alias("f")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("nearest").alias("b"))).alias("c")
    classes = classes.alias("k")
    named = (
        rows.alias("r")
        .join(classes, F.col("r.fit") & (F.col("r.label") == F.col("k.label")) & (F.col("r.vector") == F.col("k.vector")), "left")
        .join(links, F.col("k.id") == F.col("f.id"), "left")
        .join(components, F.col("k.id") == F.col("c.id"), "left")
    )
    return named.select(
        "r.vec_id",
        (F.coalesce("k.n", F.lit(1)) - 1 + F.coalesce("f.links", F.lit(0))).cast("long").alias("n_links"),
        F.coalesce("c.component", "k.id", "r.vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
