"""Quality rules whose cutoffs are certified to reject few good documents.

Each rule is a share of a text (symbols, shouting, repetition, ...), higher meaning worse. A labelled
holdout gives, per stratum and rule, how many good documents every cutoff would reject. Going from the
mildest cutoff to stricter ones, each is tested with the exact binomial tail until one fails; this
fixed order needs no correction of its own, while rules and strata share the error level equally.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, lgamma, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.tables import stage
from loglens.llm.words import mix, shingles, word_runs

SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: Cutoffs are multiples of 1 / GRID.
GRID = 100

SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"]

_LINE_END = np.zeros(256, bool)
_LINE_END[10] = True
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS.encode(), np.uint8))
_IS_CAPITAL = np.isin(np.arange(256), np.arange(65, 91))
_IS_MARK = np.isin(np.arange(256), np.frombuffer(b"!?=_~^+@\\/", np.uint8))


def text_signals(texts: pa.Array) -> pa.Array:
    """Counts per text; see :func:`with_signals`."""
    found = []
    for run in word_runs(texts):
        words, n = run.hashes(), run.n_docs

        def per_doc(flags: np.ndarray, run=run) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(flags)])[run.doc_starts])

        keys, at = shingles(words, run.doc, WINDOW)
        _, which, times = np.unique(keys ^ mix(run.doc[at] + np.uint64(1)), return_inverse=True, return_counts=True)
        again = at[times[which] > 1]
        cover = np.zeros(len(words) + 1, np.int64)
        np.add.at(cover, again, 1)
        np.add.at(cover, again + WINDOW, -1)
        repeated = np.cumsum(cover)[:-1] > 0
        character = ((run.data & 0xC0) != 0x80) & ~_BLANK[run.data]
        found.append([run.word_counts(), per_doc(character), per_doc(_IS_SYMBOL[run.data]), np.zeros(n, np.int64), np.bincount(run.doc[repeated], minlength=n), per_doc(_IS_CAPITAL[run.data]), per_doc(_IS_MARK[run.data])])
    columns = [np.concatenate(c) if found else np.zeros(0, np.int64) for c in (zip(*found, strict=True) if found else [[]] * len(SIGNALS))]
    if found:
        columns[3] = repeated_lines(texts)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], SIGNALS)


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    found = [np.zeros(0, np.int64)]
    for run in word_runs(texts, _LINE_END):
        visible = np.concatenate([[0], np.cumsum(~_BLANK[run.data])])
        worded = visible[run.ends] > visible[run.starts]
        doc = run.doc[worded]
        _, first = np.unique(run.hashes()[worded] ^ mix(doc + np.uint64(1)), return_index=True)
        found.append(np.bincount(doc, minlength=run.n_docs) - np.bincount(doc[first], minlength=run.n_docs))
    return np.concatenate(found)


def signals(text: Column) -> Column:
    """Struct of counts over a whole text (null: all 0).

    n_words; word_chars, code points in words; n_symbols; n_dup_lines; n_repeat_words, words inside
    8-word windows that occur at least twice; n_capitals (A-Z); n_marks, other loud punctuation.
    """
    kind = "struct<" + ",".join(f"{name}:bigint" for name in SIGNALS) + ">"
    return F.arrow_udf(text_signals, kind)(text)


def rule_scores(s: Column) -> dict[str, Column]:
    """Each rule's share of the text, 0 to 1 for ordinary documents, higher meaning worse."""
    per = lambda n, of: F.when(of > 0, F.least(F.lit(1.0), n / of)).otherwise(0.0)
    return {
        "symbols": per(s.n_symbols, s.word_chars),
        "capitals": per(s.n_capitals, s.word_chars),
        "marks": per(s.n_marks, s.word_chars),
        "repeats": per(s.n_repeat_words, s.n_words),
        "lines": per(s.n_dup_lines, s.n_words),
    }


def base_failed(s: Column, min_words: int = 20, max_repeat_percent: int = 30) -> Column:
    """Too short to judge, or mostly repetition."""
    return (s.n_words < min_words) | (100 * s.n_repeat_words > max_repeat_percent * s.n_words)


def tail(k: int, n: int, risk: float) -> float:
    """P(X <= k) for X of the binomial distribution with n draws of probability `risk`."""
    return min(1.0, sum(exp(lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * log(risk) + (n - i) * log(1 - risk)) for i in range(k + 1)))


def certified_cutoff(good: np.ndarray, bad: np.ndarray, risk: float, level: float) -> int | None:
    """The best cutoff among those certified to reject at most `risk` of good documents.

    good, bad: documents per score step. Best means the most bad less good documents rejected, as
    shares, ties to the milder cutoff. None if no cutoff is certified or none gains anything.
    """
    n, best, gain = int(good.sum()), None, 0.0
    good_above, bad_above = np.cumsum(good[::-1])[::-1], np.cumsum(bad[::-1])[::-1]
    for step in range(len(good) - 1, 0, -1):
        rejected = int(good_above[step])
        if rejected > risk * n or tail(rejected, n, risk) > level:
            break
        now = bad_above[step] / max(1, bad.sum()) - rejected / max(1, n)
        if now > gain:
            best, gain = step, now
    return best


def learn_cutoffs(labelled: DataFrame, risk: float = 0.02, error_level: float = 0.05) -> DataFrame:
    """Cutoffs per stratum and rule from labelled documents.

    labelled: stratum string, good boolean, signals struct. With probability 1 - error_level, no
    stratum's rules together reject more than `risk` of its good documents. Returns stratum and
    cutoffs (map of rule to cutoff); rules and strata without enough labels have none and reject nothing.
    """
    scores = rule_scores(F.col("signals"))
    rules = F.explode(F.create_map(*[x for name, score in scores.items() for x in (F.lit(name), F.floor(score * GRID).cast("int"))]))
    steps = labelled.select("stratum", "good", rules.alias("rule", "step")).groupBy("stratum", "rule", "step").agg(F.count_if("good").alias("n_good"), F.count_if(~F.col("good")).alias("n_bad"))
    steps = stage(steps, "rule-steps")
    n_rules = len(scores)
    n_tests = max(1, steps.select("stratum").distinct().count()) * n_rules

    def choose(histogram: pd.DataFrame) -> pd.DataFrame:
        good, bad = (np.bincount(histogram["step"], histogram[c], GRID + 1) for c in ("n_good", "n_bad"))
        step = certified_cutoff(good, bad, risk / n_rules, error_level / n_tests)
        found = [] if step is None else [(histogram["stratum"].iloc[0], histogram["rule"].iloc[0], step / GRID)]
        return pd.DataFrame(found, columns=["stratum", "rule", "cutoff"])

    chosen = steps.groupBy("stratum", "rule").applyInPandas(choose, "stratum string, rule string, cutoff double")
    return stage(chosen.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")), "cutoffs")


def judge(docs: DataFrame, labels: DataFrame, risk: float = 0.02, error_level: float = 0.05, stratum: str = "lang") -> DataFrame:
    """Signals and verdict of every document.

    docs: doc_id, text and the stratum column; labels: doc_id, quality (1 good, 0 bad, null ignored;
    a document labelled both ways counts as bad). Returns doc_id, signals, base_failed, kept. Null
    strata form a stratum of their own. Null and empty texts fail the base rules. Repeated rows are
    judged each time; an empty table gives no rows; without labels only the base rules reject.
    """
    seen = stage(docs.select("doc_id", F.coalesce(F.col(stratum), F.lit("")).alias("stratum"), signals(F.col("text")).alias("signals")), "signals")
    verdicts = labels.where("quality is not null").groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
    holdout = seen.where(~base_failed(F.col("signals"))).join(verdicts, "doc_id")
    s, cutoffs = F.col("signals"), learn_cutoffs(holdout, risk, error_level)
    over = F.lit(False)
    for name, score in rule_scores(s).items():
        over = over | F.coalesce(F.floor(score * GRID) >= F.round(F.col("cutoffs")[name] * GRID), F.lit(False))
    judged = seen.join(cutoffs, "stratum", "left")
    return judged.select("doc_id", "signals", base_failed(s).alias("base_failed"), (~base_failed(s) & ~over).alias("kept"))
