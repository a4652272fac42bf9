"""Corpus operators on small tables with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loglens.llm import byte_tokens, html_text, language, licenses, near_duplicates, packing, quality, search, sentence_pieces, token_counts

DOCS = "doc_id long, text string, lang string, source string, n_chars long, signature string"


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abdeghiklmnorstu") for _ in range(draw.randint(2, 9))) for _ in range(n))


LONG = words(1, 700)
TEXTS = {
    1: LONG,
    2: LONG.upper(),
    3: None,
    4: "",
    5: " \n\t ",
    6: "word",
    7: "WORD",
    8: words(2, 60) + "\n" + words(3, 80),
    9: words(4, 90) + " " + words(3, 80) + " " + words(5, 40),
    10: "it's 12  odd é漢字 😀 it's 12",
    11: "again and " * 300,
    12: LONG.replace(" ", "  ", 5) + " ending",
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "xx", "s", len(t or ""), "clash") for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def byte_ids(text: str | None) -> list[int]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_length_table_answers_every_limit(docs, vocabulary):
    lengths = [len(byte_ids(t)) for t in TEXTS.values()]
    rows = token_counts.token_length_table(docs, vocabulary).collect()
    assert sorted(r.n_tokens for r in rows) == sorted(set(lengths))
    for r in rows:
        assert r.n_docs == lengths.count(r.n_tokens) and r.total_tokens == sum(lengths)
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in lengths)
        assert r.n_docs_longer == sum(n > r.n_tokens for n in lengths)


def test_added_tokens_have_their_own_id(vocabulary):
    end = "<|endoftext|>"
    texts = [end, f"one {end} two", f"it{end}'s  {end}{end}\n", "<|endof", "text|>", f"<{end}>", "<|endoftext |>", "", f" {end}", "plain"]
    found = [ids for _, run, sizes in byte_tokens.byte_encoder(vocabulary).runs(pa.array(texts)) for ids in np.split(run, np.cumsum(sizes)[:-1])]
    assert [x.tolist() for x in found] == [byte_ids(t) for t in texts]
    assert found[0].tolist() == [50256]


def test_packing_places_every_token_once(docs, vocabulary):
    rows = packing.pack_documents(docs, vocabulary).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    assert set(pieces) == set(TEXTS)
    for doc_id, found in pieces.items():
        ids = np.array([*byte_ids(TEXTS[doc_id]), 2], "<u4")
        found.sort(key=lambda r: r.piece)
        assert [r.start for r in found] == [sum(x.length for x in found[:k]) for k in range(len(found))]
        assert all(r.length == 1024 for r in found[1:]) and sum(r.length for r in found) == len(ids)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length]) for r in found)
    for found in sequences.values():
        found.sort(key=lambda r: r.offset)
        assert [r.offset for r in found] == [sum(x.length for x in found[:k]) for k in range(len(found))]
        assert sum(r.length for r in found) <= 1024


def test_plans_use_the_histogram_exactly():
    counts = np.random.default_rng(0).integers(0, 40, 129)
    counts[0] = 0
    plan = packing.plan_sequences(counts, 128)
    used = np.zeros(129, int)
    for n, lengths in plan:
        assert n > 0 and sum(lengths) <= 128
        for length in lengths:
            used[length] += n
    assert (used == counts).all()
    assert sum(n for n, _ in plan) <= sum(n for n, _ in packing.best_fit(counts, 128)) + 1


def test_sentence_pieces_equal_the_library(docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in sentence_pieces.encode_documents(docs, path).collect():
        want = library.encode(TEXTS[r.doc_id] or "", add_bos=True, add_eos=True)
        assert r.ids == want and r.decoded == library.decode(want) and r.n_tokens == len(want)


def test_near_duplicates(docs, spark):
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    groups = {i: r.component_id for i, r in found.items()}
    assert groups == {i: i for i in TEXTS} | {2: 1, 7: 6, 12: 1}
    assert found[3].n_shingles == found[5].n_shingles == 0 and found[6].n_shingles == 1
    # near copies beyond the size up to which all pairs of a posting list are compared
    base, draw = words(9, 120).split(), random.Random(5)
    copies = []
    for i in range(90):
        own = list(base)
        for k in draw.sample(range(120), draw.choice([0, 1, 3, 7])):
            own[k] = f"edit{i}x{k}"
        copies.append((i, " ".join(own)))
    sets = {i: set(zip(t.split(), t.split()[1:])) for i, t in copies}
    want = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    want[a] = want[b] = min(want[a], want[b])
        if _ > 3:
            break
    got = near_duplicates.near_duplicates(spark.createDataFrame(copies, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in got.collect()} == want


def test_licenses(spark):
    texts = [(1, "Licensed under CC BY-NC 4.0; cc by cc by"), (2, None), (3, "GNU General\nPublic License, version 3"), (4, "xmit license mit licenses"), (4, "the MIT License")]
    got = [tuple(r) for r in licenses.scan(spark.createDataFrame(texts, "doc_id long, text string")).orderBy("doc_id", "n_words").collect()]
    assert [r[:6] for r in got] == [(1, 11, 3, 2, 9, "cc-by"), (2, 0, 0, None, None, ""), (3, 6, 1, 0, 0, "gpl"), (4, 3, 1, 1, 1, "mit"), (4, 4, 0, None, None, "")]
    assert got[0][6] == "cc-by,cc-by-nc" and got[2][6] == "gpl,gpl-3.0" and got[4][7] == 0 and all(0 <= r[7] <= 1 for r in got)


def test_page_text(spark):
    page = (
        "<html><body><header><h1>Site</h1></header><nav><a href='/'>Home</a></nav><article class=post><h2>A &amp; B</h2><p>One <b>two</b>\n three"
        "<div class='ad-box'>Buy</div><p>Four<script>var x='<p>no</p>'</script><section class=comments><p>Nice</p></section></article><footer>f</footer>"
    )
    rows = [(1, "http://a.example/x", page), (2, None, None), (3, "http://a.example/y", ""), (4, "http://b.example", "plain &lt;text&gt;")]
    got = {r.page_id: (r.text, r.n_chars) for r in html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: ("A & B\n\nOne two three\n\nFour", 26), 2: ("", 0), 3: ("", 0), 4: ("plain <text>", 12)}


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in draw.normal(size=6).round(1)]) for i in range(120)]
    vectors += [(200, vectors[5][1]), (201, None), (202, [1.0, None, 0.0]), (203, [float("nan")] * 6)]
    rows = spark.createDataFrame(vectors, "id long, vector array<double>").repartition(4)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in search.top_k(rows, F.col("id") % 20 == 0, k=7).collect()}
    whole = {i: np.floor(64 * np.array(v)) for i, v in vectors[:121]}
    want = {}
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        want |= {(q, k + 1): (i, -s) for k, (s, i) in enumerate(best)}
    assert got == want


def test_languages_and_quality(spark):
    ab, xy = (lambda s: re.sub("[^ae ]", "n", words(s, 60))), (lambda s: re.sub("[^io ]", "z", words(s, 60)))
    rows = [(i, ab(i) if i % 2 else xy(i), "ab" if i % 2 else "xy") for i in range(120)] + [(500, None, "ab"), (501, "12 !", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.identify(table).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[:120]) and got[500].lang_pred == got[501].lang_pred == "und"
    assert quality.tail(0, 10, 0.5) == pytest.approx(0.5**10)
    assert quality.certified_cutoff(np.array([900] + [0] * 10), np.array([0] * 5 + [50] + [0] * 5), 0.01, 0.01) == 5
    assert quality.certified_cutoff(np.array([90] + [0] * 10), np.array([0] * 5 + [50] + [0] * 5), 0.01, 0.01) is None
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 1), (3, None)], "doc_id long, quality int")
    judged = {r.doc_id: r for r in quality.judge(table, labels).collect()}
    assert judged[1].kept and not judged[500].kept and judged[501].signals.n_words == 2


def test_texts_in_no_known_language_go(spark):
    # four made-up languages, then texts in others and random letters
    kinds = {"aen": "[^ae ]", "ioz": "[^io ]", "utr": "[^ut ]", "hkm": "[^hk ]"}
    rows = [(i, re.sub(kinds[lang], lang[2], words(i, 60)), lang) for i in range(600) for lang in [list(kinds)[i % 4]]]
    letters = random.Random(3)
    odd = ["Все люди рождаются свободными и равными в своем достоинстве и правах.", "人人生而自由,在尊严和权利上一律平等。"]
    odd += [" ".join("".join(letters.choices("bcdfgjlpqsvwxy", k=6)) for _ in range(n)) for n in (10, 60, 300)]
    table = spark.createDataFrame(rows + [(1000 + i, t, None) for i, t in enumerate(odd)], "doc_id long, text string, lang string")
    left = {r.doc_id for r in corpus_pipeline.identified(spark, table, "").collect()}
    assert max(left) < 1000 and len(left) >= 590
