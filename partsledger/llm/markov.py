"""Score texts with a hidden Markov language model trained on the corpus.

Tokens are lower-case words and an end of text. Every word is counted over all
training texts. A latent state emits either a frequent word, the end, or "a
rare word", which is then one of the rare words by its count. Frequent words
hold at least one in 20,000 training tokens each, so there are at most 20,000
and the model has a fixed size, while the counts of rare words stay a table.

Baum-Welch trains the states: tasks add up expected transitions and emissions
over their texts, in stretches of 256 tokens, and Spark sums them by symbol.
Scoring runs the scaled forward recursion over each whole text, which gives its
exact probability; the rare words' own probabilities come from a join.

``crc32(doc_id) % 5 == 1`` marks held-out texts; a NULL doc_id is never held
out. A NULL text is empty: its only token is the end. Repeated rows are scored,
and counted, one by one. Without training texts every word is unknown.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partsledger.llm.shingles import text_chunks, word_hashes
from partsledger.llm.store import stored

STATES = 8
ITERATIONS = 6
FREQUENT_SHARE = 1 / 20_000
STRETCH = 256
# Tokens of the corpus-wide distribution that each state's emissions start from.
PRIOR = 200.0
SEED = 7

# Symbols 0 and 1; frequent words follow in order of their hashes.
END, RARE = 0, 1
TEXTS = "doc_id long, held_out boolean, symbols binary, rare binary"


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 1, F.lit(False))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in text_chunks(batch, "text"):
            words, counts = np.unique(word_hashes(texts)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def _symbols(frequent: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each text as symbols, and the hashes of its rare words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_chunks(batch, "text"):
                words, counts = word_hashes(texts)
                at = np.minimum(np.searchsorted(frequent, words), max(0, len(frequent) - 1))
                known = frequent[at] == words if len(frequent) else np.zeros(len(words), bool)
                symbols = np.where(known, at + 2, RARE).astype(np.uint16)
                ends = np.cumsum(counts).tolist()
                own = [slice(e - n, e) for e, n in zip(ends, counts.tolist(), strict=True)]
                columns = [
                    part.column("doc_id"), part.column("held_out"),
                    pa.array([symbols[s].tobytes() for s in own], pa.binary()), pa.array([words[s][~known[s]].tobytes() for s in own], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "symbols", "rare"])

    return run


class Model:
    """Start, transition and emission probabilities of the states."""

    def __init__(self, start: np.ndarray, moves: np.ndarray, emits: np.ndarray):
        self.start, self.moves, self.emits = start, moves, emits

    @classmethod
    def first(cls, symbol_counts: np.ndarray) -> Model:
        """States that differ at random and tend to last."""
        share = (symbol_counts + 0.5) / (symbol_counts + 0.5).sum()
        emits = share[:, None] * np.random.default_rng(SEED).gamma(2.0, size=(len(share), STATES))
        moves = np.full((STATES, STATES), 0.05 / (STATES - 1)) + np.eye(STATES) * (0.95 - 0.05 / (STATES - 1))
        return cls(np.full(STATES, 1 / STATES), moves, emits / emits.sum(axis=0))

    @classmethod
    def fitted(cls, starts: np.ndarray, moves: np.ndarray, emits: np.ndarray, symbol_counts: np.ndarray) -> Model:
        share = (symbol_counts + 0.5) / (symbol_counts + 0.5).sum()
        emits = emits + PRIOR * share[:, None]
        return cls((starts + 1) / (starts + 1).sum(), (moves + 1) / (moves + 1).sum(axis=1, keepdims=True), emits / emits.sum(axis=0))

    def log10_likelihood(self, texts: list[np.ndarray]) -> np.ndarray:
        """Exact log10 probability of each symbol sequence, all texts one step at a time, longest first."""
        lengths = np.array([len(t) for t in texts])
        order = np.argsort(-lengths, kind="stable")
        offsets = (np.cumsum(lengths) - lengths)[order]
        symbols = np.concatenate(texts)
        running = np.searchsorted(-lengths[order], -np.arange(lengths.max()), side="left")
        total, ahead = np.zeros(len(texts)), np.tile(self.start, (len(texts), 1))
        for step, n in enumerate(running.tolist()):
            now = ahead[:n] * self.emits[symbols[offsets[:n] + step]]
            scale = now.sum(axis=1)
            total[:n] += np.log10(scale)
            ahead = (now / scale[:, None]) @ self.moves
        out = np.empty(len(texts))
        out[order] = total
        return out

    def expected_counts(self, stretches: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, moves and emissions of ``stretches[i, :lengths[i]]``, longest first."""
        rows, width = stretches.shape
        running = np.searchsorted(-lengths, -np.arange(width), side="left")
        ahead = np.zeros((width, rows, STATES))
        scales = np.ones((width, rows))
        now = np.tile(self.start, (rows, 1))
        for step, n in enumerate(running.tolist()):
            now = now[:n] * self.emits[stretches[:n, step]]
            scales[step, :n] = now.sum(axis=1)
            now /= scales[step, :n, None]
            ahead[step, :n] = now
            now = now @ self.moves
        moves, later = np.zeros((STATES, STATES)), np.ones((rows, STATES))
        for step in range(width - 1, -1, -1):
            n = int(running[step])
            if step + 1 < width and (m := int(running[step + 1])):
                seen = later[:m] * self.emits[stretches[:m, step + 1]] / scales[step + 1, :m, None]
                moves += ahead[step, :m].T @ seen
                later[:m] = seen @ self.moves.T
            ahead[step, :n] *= later[:n]
        held = np.arange(width)[:, None] < lengths[None, :]
        symbols, weights = stretches.T[held], ahead[held]
        emits = np.stack([np.bincount(symbols, weights[:, k], len(self.emits)) for k in range(STATES)], axis=1)
        return ahead[0].sum(axis=0), moves * self.moves, emits


def _sequences(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.append(np.frombuffer(s, np.uint16), np.uint16(END)) for s in batch.column("symbols").to_pylist()]


def _expectations(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's expected counts: a row per symbol, -1 for starts and -2 - k for moves from state k."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, moves, emits = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros_like(model.emits)
        for batch in batches:
            parts = [t[i : i + STRETCH] for t in _sequences(batch) for i in range(0, len(t), STRETCH)]
            parts.sort(key=len, reverse=True)
            for i in range(0, len(parts), 2000):
                some = parts[i : i + 2000]
                lengths = np.array([len(p) for p in some])
                table = np.zeros((len(some), lengths[0]), np.uint16)
                table[np.arange(lengths[0])[None, :] < lengths[:, None]] = np.concatenate(some)
                for total, own in zip((starts, moves, emits), model.expected_counts(table, lengths), strict=True):
                    total += own
        rows = np.concatenate([emits, starts[None, :], moves])
        numbers = np.concatenate([np.arange(len(emits)), -1 - np.arange(STATES + 1)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(numbers), *(pa.array(rows[:, k]) for k in range(STATES))], ["symbol", *(f"s{k}" for k in range(STATES))])

    return run


def train(texts: DataFrame, symbol_counts: np.ndarray) -> Model:
    """Baum-Welch over all symbol sequences of ``texts``."""
    model = Model.first(symbol_counts)
    columns = ["symbol int", *(f"s{k} double" for k in range(STATES))]
    for _ in range(ITERATIONS):
        sums = texts.select("symbols").mapInArrow(_expectations(model), ", ".join(columns)).groupBy("symbol").agg(*(F.sum(f"s{k}") for k in range(STATES)))
        table = np.zeros((len(symbol_counts) + STATES + 1, STATES))
        for row in sums.collect():  # a row per symbol: at most 20,011
            table[row[0]] = row[1:]
        starts, moves = table[-1], table[-1 - np.arange(1, STATES + 1)]
        model = Model.fitted(starts, moves, table[: len(symbol_counts)], symbol_counts)
    return model


def _forward(model: Model, log_counts: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per text: its length, its frequent and end tokens, the sum of their log counts, and its symbols' log10 likelihood."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                texts = _sequences(batch)
                columns = [
                    batch.column("row"), pa.array([len(t) for t in texts], pa.int64()), pa.array([int((t != RARE).sum()) for t in texts], pa.int64()),
                    pa.array([float(log_counts[t].sum()) for t in texts]), pa.array(model.log10_likelihood(texts)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["row", "n_tokens", "n_frequent", "log_counts", "likelihood"])

    return run


def _rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            words = [np.frombuffer(w, np.int64) for w in part.column("rare").to_pylist()]
            rows = np.repeat(part.column("row").to_numpy(), [len(w) for w in words])
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(np.concatenate(words))], ["row", "word"])


def score_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs(doc_id, text)``.

    ``base_score`` is the text's log10 probability by smoothed word counts
    alone, ``score`` that of the trained model.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"), F.col("text").cast("binary").alias("text"))
    counts = stored(rows.where("NOT held_out").select("text").mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    ends = rows.where("NOT held_out").count()
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, distinct = totals[0] + ends, totals[1] + int(ends > 0)
    found = counts.where(F.col("n") >= max(1, tokens * FREQUENT_SHARE)).collect()  # at most 20,000 rows
    hashes = np.array([r[0] for r in found], np.int64).view(np.uint64)
    order = np.argsort(hashes)
    frequent, known = hashes[order], np.array([r[1] for r in found], float)[order]
    rare_tokens, rare_words = tokens - ends - known.sum(), distinct - int(ends > 0) - len(known)
    symbol_counts = np.concatenate([[ends, rare_tokens], known])

    texts = stored(rows.mapInArrow(_symbols(frequent), TEXTS).withColumn("row", F.monotonically_increasing_id()))
    model = train(texts.where("NOT held_out"), symbol_counts)
    log_counts = np.log10(symbol_counts + 0.5)
    log_counts[RARE] = 0
    scored = texts.select("row", "symbols").mapInArrow(_forward(model, log_counts), "row long, n_tokens long, n_frequent long, log_counts double, likelihood double")
    rare = (
        texts.select("row", "rare").mapInArrow(_rare_words, "row long, word long").join(counts, "word", "left")
        .groupBy("row").agg(F.count("n").alias("known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_counts"))
    )
    absent = F.col("n_tokens") - F.col("n_frequent")
    rare_counts = F.coalesce("rare_counts", F.lit(0.0))
    return (
        texts.select("row", "doc_id", "held_out").join(scored, "row").join(rare, "row", "left")
        .select(
            "doc_id", "held_out", "n_tokens",
            (F.col("n_frequent") - int(ends == 0) + F.coalesce("known", F.lit(0))).cast("long").alias("n_known"),
            F.lit(int(tokens)).cast("long").alias("train_tokens"),
            (F.col("log_counts") + rare_counts - F.col("n_tokens") * float(np.log10(tokens + 0.5 * (distinct + 1)))).alias("base_score"),
            (F.col("likelihood") + rare_counts - absent * float(np.log10(rare_tokens + 0.5 * (rare_words + 1)))).alias("score"),
        )
    )
