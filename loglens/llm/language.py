"""Language identification with a string kernel.

Two texts are as similar as the number of distinct byte n-grams they share, scaled by how many each
has. A kernel ridge machine per language is fitted over Nystroem landmarks from a bounded sample of
labelled texts. The kernel is an inner product of presence vectors, so landmarks and coefficients fold
into one weight matrix, and batches of texts are scored by a matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.words import word_runs

UNKNOWN = "und"
#: Hash buckets of n-grams, and the n-gram lengths in bytes.
BUCKETS = 1 << 14
GRAMS = (2, 3, 4)
#: Texts whose presence vectors are held at once.
BATCH = 128

_LETTERS = np.full(256, 32, np.uint32)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def presence(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One 0/1 row per text: which n-gram buckets its letters touch; all else counts as a blank."""
    n_docs = len(starts) - 1
    codes = _LETTERS[data]
    row = np.repeat(np.arange(n_docs, dtype=np.int64) * BUCKETS, np.diff(starts))
    found = np.zeros(n_docs * BUCKETS, np.uint8)
    gram = codes.copy()
    for width in range(2, max(GRAMS) + 1):
        gram = (gram[:-1] << np.uint32(8)) | codes[width - 1 :]
        if width in GRAMS:
            bucket = ((gram ^ np.uint32(width << 29)) * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
            inside = row[: len(gram)] == row[width - 1 :]
            found[(row[: len(gram)] + bucket)[inside]] = 1
    return found.reshape(n_docs, BUCKETS)


def presence_batches(texts: pa.Array) -> Iterator[np.ndarray]:
    """Presence rows of all texts in order, at most BATCH texts at a time, so that many short ones fit in memory."""
    for run in word_runs(texts):
        for at in range(0, run.n_docs, BATCH):
            bounds = run.doc_starts[at : at + BATCH + 1]
            yield presence(run.data[bounds[0] : bounds[-1]], bounds - bounds[0])


def packed_presence(texts: pa.Array) -> pa.Array:
    """Presence vectors as bit strings of BUCKETS / 8 bytes."""
    rows = [bits.tobytes() for found in presence_batches(texts) for bits in np.packbits(found, axis=1)]
    return pa.array(rows, pa.binary())


@dataclass(frozen=True)
class LanguageModel:
    """Languages and the weight of every n-gram bucket for each."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, text: Column, least: float = 0.0) -> Column:
        """Struct of lang_pred and score (0 to 1); `und` where no language scores `least`.

        Null texts, texts without a letter and an untrained model give `und` with score 0.
        """
        if not self.languages:
            return F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
        languages, weights = self.languages, self.weights

        def score(texts: pa.Array) -> pa.Array:
            names, margins = [], []
            for found in presence_batches(texts):
                rows = found.astype(np.float32)
                values = rows @ weights / np.sqrt(np.maximum(1, rows.sum(1, keepdims=True)))
                best = np.clip((values.max(1) + 1) / 2, 0, 1)
                names += [languages[k] if likeness >= least else UNKNOWN for k, likeness in zip(values.argmax(1), best, strict=True)]
                margins.append(best)
            return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(margins) if margins else [], pa.float64())], ["lang_pred", "score"])

        scored = F.arrow_udf(score, "struct<lang_pred:string,score:double>")(text)
        lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
        return F.struct(F.when(lettered, scored.lang_pred).otherwise(UNKNOWN).alias("lang_pred"), F.when(lettered, scored.score).otherwise(0.0).alias("score"))


def fit(bits: np.ndarray, langs: np.ndarray, landmarks: int = 256, ridge: float = 1e-3) -> LanguageModel:
    """One-versus-rest kernel ridge machines on landmarks, the first rows of each language in turn."""
    languages = sorted(set(langs.tolist()))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    turn = np.zeros(len(bits), np.int64)
    for name in languages:
        turn[langs == name] = np.arange((langs == name).sum())

    def scaled(part: np.ndarray) -> np.ndarray:
        return part / np.sqrt(np.maximum(1, part.sum(1, keepdims=True, dtype=np.float64)))

    chosen = scaled(bits[np.argsort(turn, kind="stable")[:landmarks]])
    # block by block, as all presence vectors as floating-point numbers would take eight times their memory
    across = np.concatenate([scaled(bits[at : at + BATCH]) @ chosen.T for at in range(0, len(bits), BATCH)])
    within = chosen @ chosen.T
    targets = np.where(langs[:, None] == np.array(languages)[None, :], 1.0, -1.0)
    balance = 1 / np.array([(langs == name).sum() for name in langs])[:, None]
    system = across.T @ (across * balance) + ridge * within + 1e-9 * np.eye(len(chosen))
    return LanguageModel(languages, (chosen.T @ np.linalg.lstsq(system, across.T @ (targets * balance), rcond=None)[0]).astype(np.float32))


def train(labelled: DataFrame, per_language: int = 400) -> LanguageModel:
    """Fit on about `per_language` texts of each language, picked by a hash of their ids.

    labelled: doc_id, text, lang. Rows with a null language or text, or a text without a letter, are
    left out. At most 200 languages, the most frequent ones, are learned, which bounds the sample.
    """
    usable = labelled.where("lang is not null").where(F.col("text").rlike(r"\p{L}"))
    counts = usable.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(200).collect()
    if not counts:
        return fit(np.zeros((0, BUCKETS), np.uint8), np.array([], object))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.create_map(*[x for r in counts for x in (F.lit(r["lang"]), F.lit(per_language / r["count"]))])
    sample = usable.where(draw < share[F.col("lang")]).select("doc_id", "lang", F.arrow_udf(packed_presence, "binary")("text").alias("bits")).orderBy("doc_id", "lang").collect()
    bits = np.unpackbits(np.frombuffer(b"".join(r.bits for r in sample), np.uint8)).reshape(len(sample), BUCKETS)
    return fit(bits, np.array([r.lang for r in sample], object))


def usual_score(model: LanguageModel, labelled: DataFrame, share: float = 0.005) -> float:
    """Score that all but a `share` of labelled texts reach; 0 without any.

    labelled: text, lang, rows on which the model was not trained. Texts in other languages and gibberish
    score lower, though not near 0, as the best of several languages is taken.
    """
    usable = labelled.where("lang is not null").where(F.col("text").rlike(r"\p{L}"))
    score = usable.select(model.predict(F.col("text")).score.alias("score")).agg(F.percentile_approx("score", share)).first()[0]
    return max(0.0, (score or 0.0) - 1e-4)  # the last digits depend on the batch


def is_held_out(doc_id: Column) -> Column:
    """A third of documents, by id, on which no model is trained."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def identify(docs: DataFrame, per_language: int = 400) -> DataFrame:
    """Predict every document's language after training on those not held out.

    Returns doc_id, held_out, lang_pred, score. Repeated rows are predicted each time; an empty table
    gives no rows; columns other than doc_id, text and lang are ignored.
    """
    held_out = F.coalesce(is_held_out(F.col("doc_id")), F.lit(False))
    model = train(docs.select("doc_id", "text", "lang").where(~held_out), per_language)
    found = docs.select("doc_id", held_out.alias("held_out"), model.predict(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
