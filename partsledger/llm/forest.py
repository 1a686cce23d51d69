"""Near-duplicate documents by an LSH forest over MinHash signatures.

Texts with equal shingle sets form one class, which goes on as one document.
Each class enters several trees; a tree sorts the classes by its own order of
the signature, so that those with the longest common prefix are neighbours.
Classes that share a tree's first values form a region. A crowded region is
taken deeper, value by value, until it is small or out of values.

Within a region each class asks for the classes most like it by a bit sketch,
and all pairs asked for are confirmed on the full shingle sets. The groups
that this gives go through the regions again: now the classes outside a
region's largest group ask for more partners, in other groups than their own.
That goes on until a round finds few new links. So a group of any size takes a
few pairs per class instead of all pairs. Trees are cut into tasks by sorted
ranges, whatever the size of a region; the first classes of regions at a cut
meet again in a second pass.

What is still apart then is compared in full: in every region, each class
outside the largest group meets all classes of other groups. Those that have a
counterpart by sketch and size bring their shingle sets along, and tasks compare
the sets of a cell of the region at once. Only links between groups leave a task,
never a row per pair. So a pair isn't lost among many that are nearly as alike,
nor between parts of a region.

Documents without words link with nothing. Rows without doc_id are not
compared and stay alone. Rows that share a doc_id count as one document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsledger.llm.components import connected_components
from partsledger.llm.shingles import mixed, shingle_sets, text_chunks
from partsledger.llm.store import discard, stored

TREES = 16
# Signature values that open a region, and those by which a crowded one is split further.
FIRST_VALUES = 4
MORE_VALUES = 4
SIGNATURE = TREES * FIRST_VALUES
CROWDED = 512
# Of 128 sketch bits: a pair at similarity 0.8 differs in 13 on average, unrelated texts in 64.
FAR_BITS = 31
# Partners that a class asks for in the first round; each later round asks for twice as many.
PARTNERS = 2
# Rounds end when one finds fewer links than one for this many classes. The full comparison finds the rest.
FEW = 100
# Classes of a region that meet all its parts, where it is cut.
ANCHORS = 16
# A cell compares about this many classes still apart with as many others of their region.
BLOCK = 512

ENTRIES = "tree long, deeper long, id long, n long, sketch long, second long"
FOUND = f"{ENTRIES}, component long, partner long"
MEMBERS = "cell long, id long, component long, asks boolean, asked boolean"


def _summaries(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = mixed(np.arange(1, 2 * SIGNATURE + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        for batch in batches:
            for part, texts in text_chunks(batch, "text"):
                sets = shingle_sets(texts, width)
                sizes = np.array([len(s) for s in sets], np.int64)
                full = np.flatnonzero(sizes)
                signatures = np.zeros((len(sets), SIGNATURE), np.uint32)
                if len(full):
                    joined = np.concatenate([sets[i] for i in full])
                    starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                    for k in range(SIGNATURE):
                        ranked = (joined ^ turns[k]) * (turns[SIGNATURE + k] | np.uint64(1))
                        signatures[full, k] = np.minimum.reduceat(ranked, starts) >> np.uint64(32)
                digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes), pa.array(digests, pa.binary()), pa.array([s.tobytes() for s in signatures], pa.binary())],
                    ["doc_id", "n_shingles", "digest", "signature"],
                )

    return run


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry per class and tree: the hash of its first values, the next ones, and a sketch of two bits per value."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(-1, SIGNATURE)
        spread = mixed(values.astype(np.uint64))
        sketch, second = (np.packbits(((spread >> np.uint64(i)) & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64).ravel() for i in (0, 1))
        for tree in range(TREES):
            at = [(tree * FIRST_VALUES + i) % SIGNATURE for i in range(FIRST_VALUES + MORE_VALUES)]
            first = np.full(len(values), tree + 1, np.uint64)
            for i in at[:FIRST_VALUES]:
                first = mixed(first * np.uint64(0x9E3779B97F4A7C15) + spread[:, i])
            deeper = np.zeros(len(values), np.uint64)
            for i in at[FIRST_VALUES:]:
                deeper = (deeper << np.uint64(16)) | (spread[:, i] >> np.uint64(48))
            columns = [first.view(np.int64), deeper.view(np.int64), batch.column("id"), batch.column("n_shingles"), sketch, second]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], ["tree", "deeper", "id", "n", "sketch", "second"])


def _most_alike(sizes: np.ndarray, sketches: np.ndarray, components: np.ndarray, partners: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions: each class outside the largest component, and the classes of others most like it."""
    unlike = sum(np.bitwise_count(bits[:, None] ^ bits).astype(np.int64) for bits in sketches)
    asked = (unlike <= FAR_BITS) & (components[:, None] != components)
    asked &= 100 * np.minimum.outer(sizes, sizes) >= percent * np.maximum.outer(sizes, sizes)
    names, members = np.unique(components, return_counts=True)
    asked[components == names[members.argmax()]] = False
    if len(sizes) > partners + 1:
        order = np.where(asked, unlike, 1000) * len(sizes) + np.arange(len(sizes))
        best = np.argpartition(order, partners - 1, axis=1)[:, :partners]
        chosen = np.zeros_like(asked)
        np.put_along_axis(chosen, best, True, axis=1)
        asked &= chosen
    return np.nonzero(np.triu(asked | asked.T))


def _candidates(percent: int, partners: int, at_cuts: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Candidate pairs in each region of a sorted task; with ``at_cuts`` also the first classes of its first and last region."""

    def parts(rows: np.ndarray, ids: np.ndarray) -> Iterator[np.ndarray]:
        """A region that no value splits any more, in parts that change with each round and share the first classes."""
        first, rest = rows[:ANCHORS], rows[ANCHORS:]
        mixed_up = rest[np.argsort(mixed(ids[rest].view(np.uint64) ^ np.uint64(partners)), kind="stable")]
        for start in range(0, len(rest), CROWDED):
            yield np.concatenate([first, np.sort(mixed_up[start : start + CROWDED])])

    def regions(tree: np.ndarray, deeper: np.ndarray, ids: np.ndarray) -> Iterator[np.ndarray]:
        todo = [(rows, 0) for rows in np.split(np.arange(len(tree)), np.flatnonzero(np.diff(tree)) + 1) if len(rows) > 1]
        while todo:
            rows, depth = todo.pop()
            if len(rows) <= CROWDED:
                yield rows
            elif depth == MORE_VALUES:
                yield from parts(rows, ids)
            else:
                prefix = deeper[rows].view(np.uint64) >> np.uint64(16 * (MORE_VALUES - depth - 1))
                order = np.argsort(prefix, kind="stable")
                cuts = np.flatnonzero(np.diff(prefix[order])) + 1
                todo.append((rows[:ANCHORS], MORE_VALUES))
                todo.extend((rows[part], depth + 1) for part in np.split(order, cuts) if len(part) > 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        tree, deeper, ids, sizes, sketch, second, components = (table.column(c).to_numpy() for c in table.column_names)
        sketches = [bits.view(np.uint64) for bits in (sketch, second)]  # the count of a negative number's bits is that of its absolute value
        left, right = [np.arange(0)], [np.arange(0)]
        for rows in regions(tree, deeper, ids):
            # In a small region, the first round has asked for every pair.
            if (partners > PARTNERS and len(rows) <= PARTNERS + 1) or (components[rows] == components[rows[0]]).all():
                continue
            a, b = _most_alike(sizes[rows], [bits[rows] for bits in sketches], components[rows], partners, percent)
            left.append(rows[a])
            right.append(rows[b])
        again = np.arange(0)
        if at_cuts:
            again = np.unique(np.concatenate([np.flatnonzero(tree == end)[:ANCHORS] for end in (tree[0], tree[-1])]))
        one, other = np.concatenate(left), np.concatenate(right)
        partner = pa.array(np.concatenate([ids[other], ids[again]]), mask=np.arange(len(one) + len(again)) >= len(one))
        found = table.take(pa.array(np.concatenate([one, again]))).append_column("partner", partner)
        yield from found.combine_chunks().to_batches()

    return run


def _sets(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_chunks(batch, "text"):
                sets = pa.array([s.tobytes() for s in shingle_sets(texts, width)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), sets], ["id", "shingles"])

    return run


def _confirmed(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("left"), batch.column("right"), strict=True):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (a, b))
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _without(pairs: DataFrame, tried: list[DataFrame]) -> DataFrame:
    """``pairs`` but for those in the tables ``tried``, stored."""
    return stored(pairs.join(reduce(DataFrame.union, tried), ["a", "b"], "left_anti") if tried else pairs)


def candidate_pairs(entries: DataFrame, percent: int, partners: int, tried: list[DataFrame]) -> DataFrame:
    """Pairs ``a < b`` of classes in different components that neighbour each other in some tree and are not in ``tried``."""
    tasks = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = entries.repartitionByRange(tasks, "tree", "deeper", "id").sortWithinPartitions("tree", "deeper", "id")
    found = stored(spread.mapInArrow(_candidates(percent, partners, at_cuts=True), FOUND))
    at_cuts = found.where("partner IS NULL").select(entries.columns).repartition("tree").sortWithinPartitions("tree", "deeper", "id")
    again = at_cuts.mapInArrow(_candidates(percent, partners, at_cuts=False), FOUND)
    both = found.union(again).where("id != partner")
    pairs = _without(both.select(F.least("id", "partner").alias("a"), F.greatest("id", "partner").alias("b")).distinct(), tried)
    discard(found)
    return pairs


def confirm_pairs(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    sets = _shingle_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), width)
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b"
    )
    found = stored(both.mapInArrow(_confirmed(percent), "a long, b long"))
    discard(sets)
    return found


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[np.ndarray]]]:
    """Rows sorted by cell in tables that end where a cell does, and the positions of each cell's rows."""

    def cells(held: list[pa.RecordBatch]) -> tuple[pa.Table, list[np.ndarray]]:
        table = pa.Table.from_batches(held)
        return table, np.split(np.arange(len(table)), np.flatnonzero(np.diff(table.column("cell").to_numpy())) + 1)

    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cell = batch.column("cell").to_numpy()
        last = int((cell == cell[-1]).argmax())
        if held and held[-1].column("cell")[0].as_py() != cell[0]:
            yield cells(held)
            held = []
        if last:
            yield cells([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield cells(held)


def _with_counterpart(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The classes of each cell that are like one of another component, by sketch and size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cells in _whole_cells(batches):
            components, sizes = (table.column(c).to_numpy() for c in ("component", "n"))
            asks, asked = (table.column(c).to_numpy() for c in ("asks", "asked"))
            sketches = [table.column(c).to_numpy().view(np.uint64) for c in ("sketch", "second")]
            keep = np.zeros(len(table), bool)
            for rows in cells:
                x, y = rows[asks[rows]], rows[asked[rows]]
                alike = sum(np.bitwise_count(bits[x, None] ^ bits[y]) for bits in sketches) <= FAR_BITS
                alike &= components[x, None] != components[y]
                alike &= 100 * np.minimum.outer(sizes[x], sizes[y]) >= percent * np.maximum.outer(sizes[x], sizes[y])
                keep[x[alike.any(axis=1)]] = True
                keep[y[alike.any(axis=0)]] = True
            yield from table.select(["cell", "id", "component", "asks", "asked"]).filter(pa.array(keep)).combine_chunks().to_batches()

    return run


def joining_links(sets: list[np.ndarray], components: np.ndarray, asks: np.ndarray, asked: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Positions of similar sets, one that asks and one asked, that join all components which any such pair joins."""
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    components, links = components.copy(), []
    for x in np.flatnonzero(asks):
        others = asked & (components != components[x])
        if not others.any():
            continue
        own = np.zeros(len(values), np.int32)
        own[places[starts[x] : starts[x] + sizes[x]]] = 1
        common = np.add.reduceat(own[places], starts)
        similar = np.flatnonzero(others & (100 * common >= percent * (sizes + sizes[x] - common)))
        joined, first = np.unique(components[similar], return_index=True)
        links.extend((int(x), int(y)) for y in similar[first])
        components[np.isin(components, joined)] = components[x]
    return links


def _links(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cells in _whole_cells(batches):
            ids, components, asks, asked = (table.column(c).to_numpy() for c in ("id", "component", "asks", "asked"))
            sets, found = table.column("shingles"), []
            for rows in cells:
                own = [np.frombuffer(s.as_buffer(), np.uint64) for s in sets.slice(rows[0], len(rows))]
                found.extend((rows[x], rows[y]) for x, y in joining_links(own, components[rows], asks[rows], asked[rows], percent))
            pairs = ids[np.array(found, np.int64).reshape(-1, 2)]
            yield pa.RecordBatch.from_arrays([pa.array(pairs.min(axis=1)), pa.array(pairs.max(axis=1))], ["a", "b"])

    return run


def _region_cells(entries: DataFrame) -> DataFrame:
    """The classes of every region with several components, dealt to cells where each one outside the largest meets all others."""
    groups = entries.groupBy("tree", "component").count().groupBy("tree")
    largest = F.max(F.struct("count", "component"))
    regions = groups.agg(largest.alias("largest"), F.sum("count").alias("members"), F.count("*").alias("groups")).where("groups > 1")
    blocks = [F.ceil(n / BLOCK).cast("int").alias(c) for n, c in ((F.col("members") - F.col("largest.count"), "across"), (F.col("members"), "down"))]
    apart = entries.drop("deeper").join(regions.select("tree", F.col("largest.component").alias("largest"), *blocks), "tree")
    row, column = (F.pmod(F.xxhash64("id"), c).cast("int") for c in ("across", "down"))
    asking = F.transform(F.sequence(F.lit(0), F.col("down") - 1), lambda j: F.struct(F.col("row").alias("i"), j.alias("j")))
    asked = F.transform(F.sequence(F.lit(0), F.col("across") - 1), lambda i: F.struct(i.alias("i"), F.col("column").alias("j")))
    placed = apart.withColumns({"row": F.when(F.col("component") != F.col("largest"), row), "column": column})
    met = F.when(F.col("row").isNull(), asked).otherwise(F.array_union(asking, asked))
    return placed.withColumn("c", F.explode(met)).select(
        F.xxhash64("tree", "c.i", "c.j").alias("cell"), "id", "n", "sketch", "second", "component",
        F.coalesce(F.col("row") == F.col("c.i"), F.lit(False)).alias("asks"), (F.col("column") == F.col("c.j")).alias("asked"),
    )


def links_still_apart(docs: DataFrame, entries: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``a < b`` that join all components which similar classes of one region still connect."""
    cells = _region_cells(entries).repartition("cell").sortWithinPartitions("cell")
    members = stored(cells.mapInArrow(_with_counterpart(percent), MEMBERS))
    sets = _shingle_sets(docs, members.select(F.col("id").alias("doc_id")).distinct(), width)
    # A document in several rows brings the sets of all.
    both = members.distinct().join(sets, "id").repartition("cell").sortWithinPartitions("cell")
    found = stored(both.mapInArrow(_links(percent), "a long, b long"))
    discard(members, sets)
    return found


def _shingle_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``id`` and ``shingles`` of the documents in ``wanted``, stored."""
    involved = stored(wanted)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(involved, "doc_id", "left_semi")
    sets = stored(texts.mapInArrow(_sets(width), "id long, shingles binary"))
    discard(involved)
    return sets


def class_components(docs: DataFrame, classes: DataFrame, links: DataFrame, width: int, percent: int) -> DataFrame:
    """``id`` and ``component`` of the classes that ``links(a, b)`` or their similarity joins to others."""
    entries = stored(classes.where("n_shingles > 0").mapInArrow(_entries, ENTRIES))
    components, partners, tried, links_found = connected_components(links), PARTNERS, [], []

    def joined(found: DataFrame) -> DataFrame:
        # Every known member's link to its component stands for all earlier links.
        return connected_components(components.select(F.col("component").alias("a"), F.col("id").alias("b")).union(found))

    def with_components() -> DataFrame:
        return entries.join(components, "id", "left").select(*entries.columns, F.coalesce("component", "id").alias("component"))

    known = count = classes.count()
    while count and count * FEW >= known:
        tried.append(candidate_pairs(with_components(), percent, partners, tried))
        links_found.append(confirm_pairs(docs, tried[-1], width, percent))
        count = links_found[-1].count()
        if count:
            components, partners = joined(links_found[-1]), 2 * partners
    links_found.append(links_still_apart(docs, with_components(), width, percent))
    if not links_found[-1].isEmpty():
        components = joined(links_found[-1])
    discard(entries, *tried, *links_found)
    return components


def group_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Documents link when their sets of ``width``-word shingles have at least
    ``percent`` of their union in common. A component's id is its smallest
    doc_id, and only that document is kept.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    signed = stored(texts.mapInArrow(_summaries(width), "doc_id long, n_shingles long, digest binary, signature binary"))
    classes = (
        signed.where("doc_id IS NOT NULL AND n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
    )
    classes, summaries = stored(classes), stored(signed.select("doc_id", "n_shingles", "digest"))
    discard(signed)
    # A document in several rows may be in several classes; they belong together.
    repeated = summaries.join(classes.select("digest", "id"), "digest").where("doc_id != id").groupBy("doc_id").agg(
        F.min("id").alias("a"), F.max("id").alias("b")
    )
    components = class_components(docs, classes, stored(repeated.where("a < b").select("a", "b")), width, percent).alias("c")
    named = (
        summaries.alias("s")
        .join(classes.select("digest", "id").alias("k"), (F.col("s.digest") == F.col("k.digest")) & (F.col("s.n_shingles") > 0) & F.col("s.doc_id").isNotNull(), "left")
        .join(components, F.col("k.id") == F.col("c.id"), "left")
        .select("s.doc_id", "s.n_shingles", F.coalesce("c.component", "k.id", "s.doc_id").alias("component_id"))
    )
    return named.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
