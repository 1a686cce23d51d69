"""Spelling variants: words one typing error apart, each led to its most frequent form.

All words are held in two tries, one of the words and one of the reversed words,
whose nodes have numbers. A pair (node before a place, node after it) then
stands for a word with one character left out, or for a whole word cut at that
place. Words that share a pair differ by exactly one replaced, inserted or
deleted character, and no others do, so neighbours are found by equal integers.

A pair is shared by at most one word for each character that could stand at its
place, and one word without it. That bounds a group by the alphabet, however
many words there are.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsledger.llm.shingles import text_chunks
from partsledger.llm.store import stored

# Runs of Latin letters and U+00C0 to U+00FF in lower-cased UTF-8.
WORD = re.compile(rb"(?:[a-z]+|\xc3[\x80-\xbf])+")
# Different words that a task counts before it passes them on.
COUNTED = 200_000
# Characters by which words are dealt to tasks. Nodes above that depth are numbered by their characters.
HEAD = 3
# Pairs of nodes in one batch.
BATCH = 200_000


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": pa.array(list(counts), pa.binary()).cast(pa.string()), "n": pa.array(counts.values(), pa.int64())})

    for batch in batches:
        for _, texts in text_chunks(batch, "text"):
            for text in texts:
                counts.update(WORD.findall(text.lower()))
            if len(counts) > COUNTED:
                yield rows()
                counts.clear()
    yield rows()


class Trie:
    """Numbers the nodes of sorted words as they come, without keeping the words.

    Each task numbers its own nodes. Words that share their first HEAD
    characters must therefore reach the same task.
    """

    def __init__(self, task: int):
        self.free, self.word, self.nodes = (task << 40) + 1, "", [0]

    def path(self, word: str) -> list[int]:
        """The nodes of all prefixes of ``word``, from the empty one on."""
        same = len(os.path.commonprefix([self.word, word]))
        top = [-sum(ord(c) + 1 << 21 * i for i, c in enumerate(word[:depth])) for depth in range(min(HEAD, len(word) + 1))]
        nodes = top + self.nodes[HEAD : same + 1]
        new = len(word) + 1 - len(nodes)
        nodes += range(self.free, self.free + new)
        self.free, self.word, self.nodes = self.free + new, word, nodes
        return nodes


def _number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each word's number, which follows code-point order, and the nodes of its prefixes."""
    task = TaskContext.get().partitionId()
    trie, number = Trie(task), task << 40
    for batch in batches:
        nodes = [trie.path(word) for word in batch.column("word").to_pylist()]
        numbers = np.arange(number, number + len(nodes))
        number += len(nodes)
        yield batch.append_column("number", pa.array(numbers)).append_column("before", pa.array(nodes, pa.list_(pa.int64())))


def _pair_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The node pairs of every word: whole at each place, and with each character left out.

    Leaving out any character of a run such as "ll" gives the same word;
    ``counts`` marks the first of them.
    """
    trie = Trie(TaskContext.get().partitionId())
    columns: list[list] = [[], [], [], [], [], []]

    def rows() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, PAIRS.types, strict=True)], schema=PAIRS)
        for column in columns:
            column.clear()
        return batch

    for batch in batches:
        for row in batch.select(["word", "number", "n", "before"]).to_pylist():
            word, before = row["word"], row["before"]
            after = trie.path(word[::-1])[::-1]
            size = len(word)
            columns[0] += before + before[:-1]
            columns[1] += after + after[1:]
            columns[2] += [False] * (size + 1) + [True] * size
            columns[3] += [True] * (size + 1) + [i == 0 or word[i] != word[i - 1] for i in range(size)]
            columns[4] += [row["number"]] * (2 * size + 1)
            columns[5] += [row["n"]] * (2 * size + 1)
            if len(columns[0]) > BATCH:
                yield rows()
    yield rows()


PAIRS = pa.schema([("before", pa.int64()), ("after", pa.int64()), ("shorter", pa.bool_()), ("counts", pa.bool_()), ("number", pa.int64()), ("n", pa.int64())])


def count_words(docs: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """``word`` and ``n`` for every word of ``text``, A-Z in lower case, that is long and frequent enough."""
    counted = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(_count, "word string, n long")
    totals = counted.where(F.char_length("word") >= least_length).groupBy("word").agg(F.sum("n").alias("n"))
    return totals.where(F.col("n") >= least_count)


def near_words(numbered: DataFrame) -> DataFrame:
    """For each word with neighbours: how many it has, and the most frequent of them (ties: the first in code-point order)."""
    pairs = numbered.repartitionByRange(F.substring(F.reverse("word"), 1, HEAD)).sortWithinPartitions(F.reverse("word"))
    pairs = pairs.mapInArrow(_pair_nodes, "before long, after long, shorter boolean, counts boolean, number long, n long")
    member = F.struct((-F.col("n")).alias("rank"), "number", "shorter", "counts")
    groups = pairs.groupBy("before", "after").agg(F.array_sort(F.collect_list(member)).alias("members")).where(F.size("members") > 1)
    groups = groups.select(
        "members",
        F.size(F.filter("members", lambda m: m["shorter"])).alias("shorter"),
        F.size(F.filter("members", lambda m: m["shorter"] & m["counts"])).alias("longer_words"),
    )
    m = F.col("m")
    whole = F.size("members") > F.col("shorter")
    near = F.when(m["shorter"], F.col("shorter") - 1 + (whole & m["counts"]).cast("int")).otherwise(F.col("longer_words"))
    other = F.when(F.col("members")[0]["number"] == m["number"], F.col("members")[1]).otherwise(F.col("members")[0])
    each = groups.select("*", F.explode("members").alias("m")).select(
        m["number"].alias("number"), near.cast("long").alias("near"), F.struct(other["rank"].alias("rank"), other["number"].alias("number")).alias("best")
    )
    return each.groupBy("number").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``number`` and ``root``: where following ``form`` from word to word ends.

    Every round doubles the steps taken. A form is more frequent than its word
    by a factor, so chains are short.
    """
    roots = stored(forms.select("number", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("number").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left").select("number", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if moved.where("moved").isEmpty():
            return roots
        roots = moved.select("number", "root")


def group_spellings(docs: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """One row per word of ``text``: ``word``, ``root``, ``n``, ``n_near``, ``form``, ``form_n``.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case. A
    word's form is its most frequent neighbour, if that occurs ``ratio`` times
    as often; its root is the last of the forms that follow from it, the word
    itself if it has none. Other columns are not read; NULL and empty texts
    have no words, and repeated rows count again.
    """
    words = stored(count_words(docs, least_length, least_count))
    dealt = words.repartitionByRange(F.substring("word", 1, HEAD)).sortWithinPartitions("word")
    numbered = stored(dealt.mapInArrow(_number_words, "word string, n long, number long, before array<long>"))
    near = stored(near_words(numbered))
    best = near.join(numbered.select("number", "n"), "number").where(-F.col("best.rank") >= ratio * F.col("n"))
    forms = stored(best.select("number", F.col("best.number").alias("form"), (-F.col("best.rank")).alias("form_n")))
    names = numbered.select("number", "word")
    return (
        numbered.select("number", "word", "n")
        .join(near.select("number", "n_near"), "number", "left")
        .join(forms.join(names.select(F.col("number").alias("form"), F.col("word").alias("form_word")), "form"), "number", "left")
        .join(last_forms(forms).join(names.select(F.col("number").alias("root"), F.col("word").alias("root_word")), "root"), "number", "left")
        .select("word", F.coalesce("root_word", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("form_word").alias("form"), "form_n")
    )
