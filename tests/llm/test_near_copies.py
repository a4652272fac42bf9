"""Groups of many near copies against a comparison of all pairs. The texts are random letters made up for the test."""

from __future__ import annotations

import itertools
import random

import pytest

from loglens.llm import near_duplicates


def group(seed: int, copies: int, edits: int) -> list[str]:
    """Copies of one text with up to `edits` words changed, some changes shared by several copies."""
    draw = random.Random(seed)

    def word() -> str:
        return "".join(draw.choice("abdeghiklmnorstu") for _ in range(6))

    base, known = [word() for _ in range(70)], [word() for _ in range(12)]
    found = []
    for _ in range(copies):
        text = list(base)
        for at in draw.sample(range(70), draw.randint(0, edits)):
            text[at] = draw.choice(known) if draw.random() < 0.5 else word()
        found.append(" ".join(text))
    return found


def components_of_all_pairs(texts: list[str]) -> dict[int, int]:
    sets = [set(zip(words, words[1:])) for words in (t.split() for t in texts)]
    parent = list(range(len(texts)))

    def top(k: int) -> int:
        while parent[k] != k:
            k = parent[k]
        return k

    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            high, low = sorted((top(a), top(b)), reverse=True)
            parent[high] = low
    return {k: top(k) for k in range(len(texts))}


@pytest.mark.parametrize("seed, edits", [(1, 8), (2, 14)])
def test_no_link_is_lost_in_large_groups(spark, seed, edits):
    texts = group(seed, 260, edits) + group(seed + 10, 40, 6)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    expected = components_of_all_pairs(texts)
    assert 2 < len(set(expected.values())) < len(texts)
    assert found == expected


def test_classes_are_not_gathered_on_the_driver(spark):
    """Tables that grow with the corpus meet by shuffles even when they are small."""
    docs = spark.createDataFrame([(i, f"made up text number {i // 2}") for i in range(8)], "doc_id long, text string")
    posts = near_duplicates._prefix_posts(near_duplicates.signatures(docs, 2))
    plan = posts._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
