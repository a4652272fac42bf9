"""Toxic passages and scores. All texts are made up for the tests; the telling words are nonsense."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from loglens.llm import toxicity

STEMS = ["quexil", "vrunk", "zompit"]


def stretches_by_definition(scores: list[float]) -> list[tuple[int, int]]:
    """Strongest stretch (shortest first), then the same left and right of it."""
    best, where = 0.0, None
    for a in range(len(scores)):
        total = 0.0
        for b in range(a, len(scores)):
            total += scores[b]
            if total > best or (where and total == best and b + 1 - a < where[1] - where[0]):
                best, where = total, (a, b + 1)
    if where is None:
        return []
    a, b = where
    right = [(x + b, y + b) for x, y in stretches_by_definition(scores[b:])]
    return [*stretches_by_definition(scores[:a]), where, *right]


@pytest.mark.parametrize("seed", range(40))
def test_stretches_are_all_maximal_ones(seed):
    scores = np.random.default_rng(seed).normal(-0.2, 1, 1 + seed % 25)
    assert [x[:2] for x in toxicity.maximal_stretches(scores)] == stretches_by_definition(scores.tolist())


def text(seed: int, toxic: bool, n: int = 80) -> str:
    draw = random.Random(seed)
    found = ["".join(draw.choice("abdeghiklmnorstu") for _ in range(draw.randint(2, 5))) for _ in range(n)]
    if toxic:
        at = draw.randrange(n - 10)
        found[at : at + 6] = [draw.choice(STEMS) + draw.choice("aeiou") + draw.choice("lmnr") for _ in range(6)]
    return " ".join(found)


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(i, text(i, i % 4 == 0), "clash") for i in range(1000)]
    odd = [(2000, None, "x"), (2001, "", "x"), (2002, " 12 !? ", "x"), (2003, text(1, False, 60_000), "x"), (2004, "so so " * 5000, "x"), (0, rows[0][1], "copy")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, toxic string").repartition(3)
    labels = [(i, int(i % 4 == 0), 1) for i in range(1000)] + [(1, None, 0), (2001, 0, 0), (None, 1, 0), (9999, 1, 0)]
    return toxicity.score_documents(docs, spark.createDataFrame(labels, "doc_id long, toxic int, text int")).collect()


def test_held_out_texts_are_told_apart(scored):
    held = [r for r in scored if r.held_out and r.doc_id < 1000]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in scored)
    right = [r.predicted == int(r.doc_id % 4 == 0) for r in held]
    assert sum(right) >= 0.97 * len(right)


def test_passages_cover_the_telling_words(scored):
    found = next(r for r in scored if r.doc_id == 8)
    telling = [k for k, word in enumerate(text(8, True).split()) if word.startswith(tuple(STEMS))]
    best = max(found.passages, key=lambda p: p.strength)
    assert best.start_word <= telling[0] and telling[-1] < best.end_word <= telling[-1] + 5


def test_odd_texts(scored):
    odd = {r.doc_id: r for r in scored if r.doc_id >= 2000}
    least = min(r.score for r in scored)
    assert all(odd[i].score == least and odd[i].passages == [] for i in (2000, 2001, 2002))
    assert odd[2003].predicted == odd[2004].predicted == 0
    assert len([r for r in scored if r.doc_id == 0]) == 2


def test_words_that_only_toxic_texts_have():
    """A long word that thousands of toxic texts and no other have gets a finite weight, as do all its beginnings."""
    levels = len(toxicity.STEMS) + 1
    rows = [{"level": k, "unit": k + 1, "above": k, "n0": 0, "n1": 9000, "n2": 0, "n3": 9000} for k in range(levels)]
    rows += [{"level": levels - 1, "unit": 99, "above": 0, "n0": 9000, "n1": 0, "n2": 9000, "n3": 0}]
    model = toxicity._log_odds(pa.Table.from_pylist(rows), (0, 1))
    assert np.isfinite(model.log_odds).all()
    assert (np.diff(model.log_odds[:levels]) > 0).all() and model.log_odds[-1] < 0


def test_without_rows_or_without_toxic_labels(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert toxicity.score_documents(docs.limit(0), labels.limit(0)).collect() == []
    assert [(r.predicted, r.passages) for r in toxicity.score_documents(docs, labels).collect()] == [(0, [])]
