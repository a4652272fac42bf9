"""License tags, names in any order and sentences of license texts."""

from __future__ import annotations

from loglens.llm import licenses

CASES = {
    "// SPDX-License-Identifier: MIT\nint main": "mit",
    "SPDX-License-Identifier: Apache-2.0": "apache-2.0",
    "SPDX-License-Identifier: MPL-2.0": "mpl-2.0",
    "SPDX-License-Identifier: ISC": "isc",
    "SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0",
    "SPDX-License-Identifier: LGPL-3.0-only": "lgpl-3.0",
    "SPDX-License-Identifier: EPL-2.0": "epl",
    "Apache 2.0 License": "apache-2.0",
    "released under the Apache v2 license": "apache-2.0",
    "the code is GPLv3": "gpl-3.0",
    "GPL 2.0 applies": "gpl-2.0",
    "under the MPL 2.0": "mpl-2.0",
    "Apache 2 web server, simple and fast": "",
    "Neither the name of the Example Works nor the names of its contributors may be used to endorse or promote products derived from this software": "bsd-3-clause",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "": "",
}


def test_rules_name_the_license(spark):
    sentences = {text.replace("...", "the university"): label for label, text in licenses.SENTENCES}
    tags = {f"SPDX-License-Identifier: {i}": None for i in licenses.IDENTIFIERS}
    texts = list(CASES | sentences | tags)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {texts[r.doc_id]: r for r in licenses.scan(docs).collect()}
    assert {text: found[text].labels for text in CASES} == CASES
    assert {text: found[text].labels for text in sentences} == sentences
    assert all(found[text].labels.split(",")[0] and found[text].score == 1.0 for text in tags)
    assert licenses.scan(docs.limit(0)).collect() == []
