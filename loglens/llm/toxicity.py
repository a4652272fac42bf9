"""Toxic passages and toxicity scores of documents.

Every word has a log-odds of standing in a toxic text rather than in another, with a Dirichlet prior
centred on the log-odds of the word's beginning, so that new forms of a known stem count as well. Less a
fixed price per word, a text becomes a walk that falls on ordinary words and rises on telling ones. One
linear scan finds all its maximal rising stretches. How high the best stretch of a clean text of n words
gets follows an extreme-value distribution; the excess over it, summed over a text's stretches, gives
the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.words import Run, mix, word_runs

#: Lengths, in bytes, of the word beginnings that have log-odds of their own.
STEMS = tuple(range(3, 10))
#: Weight of the prior, in words seen, and the price of each word.
PRIOR = 4.0
PRICE = 0.5
#: Words or beginnings seen in fewer training texts take the log-odds of a shorter beginning.
LEAST_SEEN = 3
#: Excess from which stretches after the strongest one count; long clean texts have some with less.
FURTHER = 2.0

_SEPARATORS = np.zeros(256, bool)
_SEPARATORS[:128] = True
_SEPARATORS[[*range(65, 91), *range(97, 123)]] = False
_LEVEL_SEEDS = mix(np.arange(101, 101 + len(STEMS) + 1, dtype=np.uint64))

PASSAGE = "struct<start_word:int,end_word:int,strength:double>"


def _levels(run: Run, pick: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each beginning's length and then whole words: which of the picked words have one, and their hashes."""
    starts, ends = run.starts[pick], run.ends[pick]
    hashes = run.span_hashes(starts, [np.minimum(ends, starts + size) for size in STEMS] + [ends], lower=True)
    for seed, size, found in zip(_LEVEL_SEEDS, (*STEMS, 0), hashes, strict=True):
        has = ends - starts > size
        yield has, found[has] ^ seed


def _first_uses(run: Run, words: np.ndarray) -> np.ndarray:
    """Index of each text's first use of each of its words, ascending."""
    return np.sort(np.unique(words ^ mix(run.doc + np.uint64(1)), return_index=True)[1])


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of keys in a sorted table, and whether they are in it."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def maximal_stretches(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal stretches (start, end, sum) of positive sum, in time linear in the positive scores.

    No stretch can be made stronger by shortening or extending it, and they do not overlap.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum after, last one that starts lower
    for k in np.flatnonzero(scores > 0).tolist():
        start, end, low, high = k, k + 1, float(total[k]), float(total[k + 1])
        at = len(found) - 1
        while True:
            while at >= 0 and found[at][2] >= low:
                at = found[at][4]
            if at < 0 or found[at][3] >= high:
                found.append((start, end, low, high, at))
                break
            start, low = found[at][0], found[at][2]
            before = found[at][4]
            del found[at:]
            at = before
    return [(start, end, high - low) for start, end, low, high, _ in found]


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds by hash of a word or beginning, and the calibration of stretches and scores."""

    units: np.ndarray
    log_odds: np.ndarray
    #: A clean text of n words holds density * n * exp(-decay * x) stretches of strength x or more.
    decay: float = 1.0
    density: float = 1.0
    #: Score = logistic(slope * excess + offset).
    slope: float = 0.0
    offset: float = -30.0

    def walks(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Score of every word of each text; a repeated word only costs its price."""
        for run in word_runs(texts, _SEPARATORS):
            words = run.hashes(lower=True)
            _, pick, which = np.unique(words, return_index=True, return_inverse=True)
            odds = np.zeros(len(pick))
            for has, keys in _levels(run, pick):
                at, known = _find(self.units, keys)
                where = np.flatnonzero(has)[known]
                odds[where] = self.log_odds[at[known]]
            first = _first_uses(run, words)
            scores = np.zeros(len(run.doc))
            scores[first] = odds[which[first]]
            yield from np.split(scores - PRICE, run.word_bounds()[1:-1])

    def excess(self, strengths: np.ndarray, n_words: int) -> float:
        """How far a text's strongest stretch exceeds that of clean texts of its length, plus what further clear ones add."""
        if not len(strengths):
            return -10.0
        over = self.decay * strengths - np.log(self.density * n_words)
        best = over.argmax()
        return float(max(over[best], -10.0) + np.maximum(np.delete(over, best) - FURTHER, 0).sum())

    def judge(self, text: Column, significance: float = 0.05) -> Column:
        """Struct of score (0 to 1) and passages: stretches that a clean text has with at most this chance."""

        def scan(texts: pa.Array) -> pa.Array:
            scores, passages = [], []
            for walk in self.walks(texts):
                stretches = maximal_stretches(walk)
                excess = self.excess(np.array([x[2] for x in stretches]), len(walk))
                scores.append(1 / (1 + np.exp(-np.clip(self.slope * excess + self.offset, -30, 30))))
                chances = [self.density * len(walk) * np.exp(-self.decay * x[2]) for x in stretches]
                passages.append([{"start_word": a, "end_word": b, "strength": s} for (a, b, s), e in zip(stretches, chances, strict=True) if e <= significance])
            kind = pa.struct([("start_word", pa.int32()), ("end_word", pa.int32()), ("strength", pa.float64())])
            return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(passages, pa.list_(kind))], ["score", "passages"])

        return F.arrow_udf(scan, f"struct<score:double,passages:array<{PASSAGE}>>")(text)


def _count_units(labelled: DataFrame) -> pa.Table:
    """Per word or beginning: level, hash, hash of the next shorter one, and first uses in texts by fold and label."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = np.asarray(batch.column(1)) * 2 + np.asarray(batch.column(2))
            for run in word_runs(batch.column(0), _SEPARATORS):
                first = _first_uses(run, run.hashes(lower=True))
                parent = np.zeros(len(first), np.uint64)
                of_text = group[run.first : run.first + run.n_docs][run.doc[first]]
                for level, (has, keys) in enumerate(_levels(run, first)):
                    units, at, which = np.unique(keys, return_index=True, return_inverse=True)
                    uses = np.zeros((len(units), 4), np.int64)
                    np.add.at(uses, (which, of_text[has]), 1)
                    above = parent[has][at]
                    parent[has] = keys
                    columns = [pa.array(np.full(len(units), level, np.int32)), pa.array(units.view(np.int64)), pa.array(above.view(np.int64)), *[pa.array(np.ascontiguousarray(uses[:, k])) for k in range(4)]]
                    yield pa.record_batch(columns, ["level", "unit", "above", "n0", "n1", "n2", "n3"])

    counted = labelled.select("text", "fold", "toxic").mapInArrow(count, "level int, unit long, above long, n0 long, n1 long, n2 long, n3 long")
    sums = [F.sum(f"n{k}").alias(f"n{k}") for k in range(4)]
    return counted.groupBy("level", "unit", "above").agg(*sums).where(f"n0 + n1 + n2 + n3 >= {LEAST_SEEN}").toArrow()


def _log_odds(counts: pa.Table, folds: tuple[int, ...]) -> ToxicityModel:
    """Log-odds of every unit against all words, each level's prior centred on the level above."""
    column = {name: counts.column(name).to_numpy() for name in counts.column_names}
    clean, toxic = (sum(column[f"n{2 * fold + label}"] for fold in folds).astype(float) for label in (0, 1))
    whole = column["level"] == len(STEMS)
    share = (toxic[whole].sum() + 1) / (toxic[whole].sum() + clean[whole].sum() + 2)
    units, above = column["unit"].view(np.uint64), column["above"].view(np.uint64)
    order = np.argsort(units)
    # chances of either label, each kept by itself: one close to 1 would round to it and have no log-odds
    chance, rest = np.full(len(units), share), np.full(len(units), 1 - share)
    for level in range(len(STEMS) + 1):
        here = np.flatnonzero(column["level"] == level)
        at, known = _find(units[order], above[here])
        seen = toxic[here] + clean[here] + PRIOR
        for found, uses, usual in ((chance, toxic, share), (rest, clean, 1 - share)):
            prior = np.where(known, found[order[at]], usual) if len(units) else found[here]
            found[here] = (uses[here] + PRIOR * prior) / seen
    odds = np.log(chance) - np.log(rest) - np.log(share / (1 - share))
    return ToxicityModel(units[order], odds[order].astype(np.float32))


def _extreme_values(best: np.ndarray, n_words: np.ndarray) -> tuple[float, float]:
    """Most likely decay and density given the best stretch and length of each clean text."""
    best, n_words = best[best > 0], n_words[best > 0]
    if len(best) < 2:
        return 1.0, 1.0
    low, high = 0.05, 20.0
    for _ in range(60):
        decay = (low * high) ** 0.5
        weight = n_words * np.exp(-decay * (best - best.min()))
        rising = 1 / decay - best.mean() + (weight * best).sum() / weight.sum() > 0
        low, high = (decay, high) if rising else (low, decay)
    return decay, len(best) / float((n_words * np.exp(-decay * best)).sum())


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through labels y, by Newton's method with a slight pull to 0."""
    rows, beta = np.stack([x, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        hessian = (rows * (p * (1 - p))[:, None]).T @ rows + 1e-2 * np.eye(2)
        step = np.linalg.solve(hessian, rows.T @ (y - p) - 1e-2 * beta)
        beta = beta + np.clip(step, -2, 2)
    return float(max(beta[0], 0.0)), float(beta[1])


def train(docs: DataFrame, labels: DataFrame, per_label: int = 20_000) -> ToxicityModel:
    """Fit on at most about `per_label` toxic and as many other texts, picked by a hash of their ids.

    docs: doc_id, text. labels: doc_id, toxic (0 or 1; others are ignored). Half of the texts measure how
    strong stretches get under log-odds learned from the other half; the final log-odds use all of them.
    Without texts of both labels every score is near 0.
    """
    marked = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("long").alias("toxic")).distinct()
    sizes = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    nothing = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0, np.float32))
    if len(sizes) < 2:
        return nothing
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("toxic") == 1, F.lit(per_label / sizes[1])).otherwise(F.lit(per_label / sizes[0]))
    drawn = marked.where(draw < share).withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(2)))
    # at most some 2 * per_label rows of three numbers
    sample = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    counts = _count_units(sample)
    half = _log_odds(counts, (0,))

    def measure(texts: pa.Array) -> pa.Array:
        strengths = [[x[2] for x in maximal_stretches(walk)] + [float(len(walk))] for walk in half.walks(texts)]
        return pa.array(strengths, pa.list_(pa.float64()))

    rows = sample.where("fold = 1").select("toxic", F.arrow_udf(measure, "array<double>")("text").alias("measured")).collect()
    rows = [(r.toxic, np.array(r.measured[:-1]), r.measured[-1]) for r in rows if r.measured[-1] > 0]
    if len({toxic for toxic, _, _ in rows}) < 2:
        return nothing
    clean = [(s.max(initial=0.0), n) for toxic, s, n in rows if not toxic]
    decay, density = _extreme_values(*np.array(clean).T)
    half = replace(half, decay=decay, density=density)
    slope, offset = _logistic(np.array([min(half.excess(s, n), 50.0) for _, s, n in rows]), np.array([toxic for toxic, _, _ in rows]))
    return replace(_log_odds(counts, (0, 1)), decay=decay, density=density, slope=slope, offset=offset)


def score_documents(docs: DataFrame, labels: DataFrame, per_label: int = 20_000, threshold: float = 0.7) -> DataFrame:
    """Score every document's toxicity after training on those not held out, a third by a hash of their ids.

    docs: doc_id, text. labels: doc_id, toxic. Returns doc_id, held_out, score (0 to 1), predicted (1 from
    `threshold` on) and passages (start_word, end_word, strength; words are runs of letters, from 0). Null,
    empty and wordless texts get the lowest score and no passage; very long texts are scanned whole;
    repeated rows are scored each time; an empty table gives no rows; other columns are ignored.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train(docs.where(~held_out), labels.where(~held_out), per_label)
    found = docs.select("doc_id", held_out.alias("held_out"), model.judge(F.coalesce("text", F.lit(""))).alias("found"))
    return found.select("doc_id", "held_out", "found.score", (F.col("found.score") >= threshold).cast("int").alias("predicted"), "found.passages")
