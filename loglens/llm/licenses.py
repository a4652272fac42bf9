"""License scan: ordered signature rules over normalised words, in plain Spark expressions.

A text becomes its lower-case words joined by single spaces. Each rule has a keyword and a pattern; only
rules whose keyword occurs in the text are tried. Detections are word intervals: one that lies inside
another is suppressed, and of equal intervals the rule with the higher priority stays.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that always count, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

_V = r"(?: (?:version|v) ?)?"
#: Label, keyword, and the words that name the license; digits of a version may stand apart.
NAMES = [
    ("gpl-1.0", "general public license", rf"(?:gnu )?general public license{_V} ?1(?: 0)?"),
    ("gpl-2.0", "general public license", rf"(?:gnu )?general public license{_V} ?2(?: 0)?"),
    ("gpl-3.0", "general public license", rf"(?:gnu )?general public license{_V} ?3(?: 0)?"),
    ("gpl", "general public license", r"(?:gnu )?general public license"),
    ("gpl-2.0", "gpl", r"(?:gnu )?gpl ?(?:v|version )?2(?: 0)?"),
    ("gpl-3.0", "gpl", r"(?:gnu )?gpl ?(?:v|version )?3(?: 0)?"),
    ("gpl", "gpl", r"(?:gnu )?gpl"),
    ("lgpl-2.1", "lesser general public license", rf"(?:gnu )?lesser general public license{_V} ?2 1"),
    ("lgpl-3.0", "lesser general public license", rf"(?:gnu )?lesser general public license{_V} ?3(?: 0)?"),
    ("lgpl", "lesser general public license", r"(?:gnu )?lesser general public license"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl(?: ?v?[23](?: [01])?)?"),
    ("agpl-3.0", "affero general public license", rf"(?:gnu )?affero general public license(?:{_V} ?3(?: 0)?)?"),
    ("agpl-3.0", "agpl", r"(?:gnu )?agpl(?: ?v?3(?: 0)?)?"),
    ("gfdl", "free documentation license", r"(?:gnu )?free documentation license"),
    ("apache-1.1", "apache", rf"apache(?: software)? license{_V} ?1 1"),
    ("apache-2.0", "apache", rf"apache(?: software)? license{_V} ?2(?: 0)?"),
    ("apache-2.0", "apache", r"apache ?(?:v|version )?2(?: 0)? (?:software )?license"),
    ("apache", "apache", r"apache(?: software)? license"),
    ("mit", "mit license", r"mit license"),
    ("mit", "permission is hereby granted free of charge", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "isc license", r"isc license"),
    ("isc", "permission to use copy modify", r"permission to use copy modify and or distribute this software for any purpose"),
    ("bsd-2-clause", "bsd", r"(?:2 clause|simplified|freebsd) bsd(?: license)?|bsd 2 clause(?: license)?"),
    ("bsd-3-clause", "bsd", r"(?:3 clause|new|revised|modified) bsd(?: license)?|bsd 3 clause(?: license)?"),
    ("bsd", "bsd", r"bsd(?: style)? license"),
    ("bsd", "redistribution and use in source", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl-1.1", "mozilla public license", rf"mozilla public license{_V} ?1 1"),
    ("mpl-2.0", "mozilla public license", rf"mozilla public license{_V} ?2(?: 0)?"),
    ("mpl-2.0", "mpl", r"mpl ?(?:v|version )?2(?: 0)?"),
    ("mpl", "mozilla public license", r"mozilla public license"),
    ("epl", "eclipse public license", rf"eclipse public license(?:{_V} ?[12](?: 0)?)?"),
    ("eupl", "european union public licen", r"european union public licen[cs]e"),
    ("cddl", "common development and distribution", r"common development and distribution license"),
    ("artistic", "artistic license", r"artistic license(?: 2(?: 0)?)?"),
    ("zlib", "zlib license", r"zlib license"),
    ("bsl-1.0", "boost software license", r"boost software license"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("odbl", "open database license", r"open database license"),
    ("ofl", "open font license", r"(?:sil )?open font license"),
    ("psf", "python software foundation", r"python software foundation license"),
    ("cc0", "cc0", r"(?:creative commons )?cc0"),
    ("cc-by-nc-nd", "cc by", r"cc by nc nd(?: [1-4] 0)?"),
    ("cc-by-nc-sa", "cc by", r"cc by nc sa(?: [1-4] 0)?"),
    ("cc-by-nc", "cc by", r"cc by nc(?: [1-4] 0)?"),
    ("cc-by-nd", "cc by", r"cc by nd(?: [1-4] 0)?"),
    ("cc-by-sa", "cc by", r"cc by sa(?: [1-4] 0)?"),
    ("cc-by", "cc by", r"cc by(?: [1-4] 0)?"),
    ("cc-by-nc-nd", "creative commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s"),
    ("cc-by-nc-sa", "creative commons", r"creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial"),
    ("cc-by-nd", "creative commons", r"creative commons attribution no ?deriv(?:ative)?s"),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike"),
    ("cc-by", "creative commons", r"creative commons attribution"),
    ("public-domain", "public domain", r"(?:released into|dedicated to|in) the public domain"),
    ("all-rights-reserved", "all rights reserved", r"all rights reserved"),
]
#: Identifiers that stand in a file's license tag.
IDENTIFIERS = (
    "0BSD AFL-3.0 AGPL-3.0 Apache-1.1 Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CC-BY-3.0 CC-BY-4.0 CC-BY-NC-4.0 CC-BY-NC-ND-4.0 "
    "CC-BY-NC-SA-4.0 CC-BY-ND-4.0 CC-BY-SA-3.0 CC-BY-SA-4.0 CC0-1.0 CDDL-1.0 EPL-1.0 EPL-2.0 EUPL-1.2 GPL-1.0 GPL-2.0 GPL-3.0 ISC LGPL-2.1 LGPL-3.0 "
    "MIT MPL-1.1 MPL-2.0 MS-PL NCSA ODbL-1.0 OFL-1.1 PostgreSQL Unlicense UPL-1.0 WTFPL Zlib"
).split()
#: Sentences of the license texts themselves, by label; `...` stands for up to twelve words such as a holder's name.
SENTENCES = [
    ("apache-2.0", "you may not use this file except in compliance with the license"),
    ("apache-2.0", "hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    ("bsd-3-clause", "neither the name of ... nor the names of its contributors may be used to endorse or promote products derived from this software"),
    ("bsl-1.0", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("cc0", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders"),
    ("epl", "the accompanying program is provided under the terms of this eclipse public license"),
    ("gpl", "everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("zlib", "the origin of this software must not be misrepresented you must not claim that you wrote the original software"),
]
#: Words around a name, with their priority and the confidence that the text is under that license.
FORMS = [
    (3, 1.0, r"spdx license identifier {name}"),
    (2, 0.95, r"(?:licen[cs]ed|released|distributed|published|available) under (?:the |an? )?(?:terms of )?(?:the )?{name}"),
    (1, 0.8, r"(?:subject to|governed by|according to|under) (?:the )?(?:terms of )?(?:the )?{name}"),
    (0, 0.6, r"{name}"),
]


@dataclass(frozen=True)
class Rule:
    """A signature: `pattern` is tried on texts that contain `keyword`."""

    label: str
    keyword: str
    pattern: str
    priority: int
    confidence: float


def default_rules() -> list[Rule]:
    """Every name in every form, names listed first ahead of later ones within a form; tags and sentences go before all."""
    named = [
        Rule(label, keyword, form.format(name=f"(?:{name})"), priority * len(NAMES) + len(NAMES) - place, confidence)
        for priority, confidence, form in FORMS
        for place, (label, keyword, name) in enumerate(NAMES)
    ]
    first = (len(FORMS) + 1) * len(NAMES)
    tags = [
        Rule(_identifier_label(i), "spdx license identifier", f"spdx license identifier {re.sub('[-.]', ' ', i.lower())}(?: only| or later)?", first, 1.0)
        for i in IDENTIFIERS
    ]
    return named + tags + [Rule(label, text.split(" ... ")[0], text.replace(" ... ", " (?:[^ ]+ ){1,12}"), first, 1.0) for label, text in SENTENCES]


def _identifier_label(identifier: str) -> str:
    """The identifier in lower case, without a version where the names are labelled without one."""
    known, full = {label for label, _, _ in NAMES}, identifier.lower()
    bare = re.sub(r"-[0-9.]+$", "", full)
    return bare if full not in known and bare in known else full


def normalised(text: Column) -> Column:
    """Words (ASCII letters and digits, and all non-ASCII characters) joined by single blanks; null is empty."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " "))


def _blanks(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def places(words: Column, pattern: Column) -> Column:
    """Word intervals (first, end) where a pattern matches whole words of a normalised text."""
    whole = F.concat(F.lit("(?<![^ ])(?:"), pattern, F.lit(")(?![^ ])"))
    between = F.transform(F.split(words, whole, -1), _blanks)
    within = F.transform(F.regexp_extract_all(words, whole, F.lit(0)), _blanks)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<first:int,end:int>>").alias("found"))

    def step(state: Column, gaps: Column) -> Column:
        first = state.at + gaps.before
        return F.struct((first + gaps.inside).alias("at"), F.concat(state.found, F.array(F.struct(first.alias("first"), (first + gaps.inside + 1).alias("end")))).alias("found"))

    gaps = F.zip_with(F.slice(between, F.lit(1), F.size(within)), within, lambda b, w: F.struct(b.alias("before"), w.alias("inside")))
    return F.aggregate(gaps, start, step, lambda state: state.found)


def detections(words: Column, rules: list[Rule]) -> Column:
    """All matches of all rules in a lower-case normalised text, ordered so that a containing one comes first."""
    table = F.array(*[F.struct(F.lit(r.label).alias("label"), F.lit(r.keyword).alias("keyword"), F.lit(r.pattern).alias("pattern"), F.lit(r.priority).alias("priority"), F.lit(r.confidence).alias("confidence")) for r in rules])
    tried = F.filter(table, lambda r: F.contains(words, r.keyword))
    found = F.flatten(
        F.transform(
            tried,
            lambda r: F.transform(
                places(words, r.pattern),
                lambda p: F.struct(p["first"].alias("first"), (-p["end"]).alias("minus_end"), (-r.priority).alias("minus_priority"), r.label.alias("label"), r.confidence.alias("confidence")),
            ),
        )
    )
    return F.sort_array(found)


def resolved(found: Column) -> Column:
    """Labels and best confidence of the detections that no earlier one in order contains."""
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score"))

    def step(state: Column, d: Column) -> Column:
        longer = F.struct((-d.minus_end).alias("end"), F.array_union(state.labels, F.array(d.label)).alias("labels"), F.greatest(state.score, d.confidence).alias("score"))
        return F.when(-d.minus_end > state.end, longer).otherwise(state)

    return F.aggregate(found, start, step)


def scan(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Licenses named in every document.

    Returns doc_id; n_words; n_base, places of the fixed phrases; first_word and last_word, their
    smallest and largest start (words from 0, null if none); base_labels; labels, with the rules' own;
    score, 0 without labels. Labels are distinct, sorted and comma-joined. Null and empty texts have no
    words; an empty table gives an empty one; repeated rows are scanned each time, texts of any length
    whole; columns other than doc_id and text are ignored.
    """
    rules = default_rules() if rules is None else rules
    keywords = {r.keyword for r in rules} | set(PHRASES)
    keywords = sorted(k for k in keywords if not any(other in k for other in keywords - {k}))
    lower = F.lower("words")
    candidate = reduce(lambda a, b: a | b, [F.contains(F.col("folded"), F.lit(k)) for k in keywords])
    texts = docs.select("doc_id", normalised(F.col("text")).alias("words"))
    texts = texts.select("doc_id", "words", F.when(F.col("words") == "", 0).otherwise(_blanks(F.col("words")) + 1).cast("long").alias("n_words"), lower.alias("folded"))
    texts = texts.select("doc_id", "n_words", F.when(candidate, F.col("words")).alias("words"))
    words = F.translate("words", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    texts = texts.select("doc_id", "n_words", words.alias("words"))

    def phrase_hits(phrase: str, label: str) -> Column:
        return F.transform(places(F.col("words"), F.lit(phrase)), lambda p: F.struct(p["first"].alias("at"), F.lit(label).alias("label")))

    hits = F.concat(*[phrase_hits(phrase, label) for phrase, label in PHRASES.items()])
    found = texts.select("doc_id", "n_words", hits.alias("base"), resolved(detections(F.col("words"), rules)).alias("own"))
    base = F.coalesce(F.array_distinct(F.col("base.label")), F.array().cast("array<string>"))
    labels = F.array_union(base, F.coalesce(F.col("own.labels"), F.array().cast("array<string>")))
    return found.select(
        "doc_id",
        "n_words",
        F.coalesce(F.size("base"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min("base.at").cast("long").alias("first_word"),
        F.array_max("base.at").cast("long").alias("last_word"),
        F.array_join(F.sort_array(base), ",").alias("base_labels"),
        F.array_join(F.sort_array(labels), ",").alias("labels"),
        F.coalesce("own.score", F.lit(0.0)).alias("score"),
    )
