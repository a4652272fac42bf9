"""Main text of pages that don't mark their article, and of hosts whose pages vote. All pages are made up."""

from __future__ import annotations

import pytest

from loglens.llm import html_text

LONG = "long text of the body " * 20
BODY = f"<p>{LONG}</p>"


@pytest.mark.parametrize("page, kept", [
    (f"<body><nav>Menu</nav><div class=post><h1>Title</h1><p>Lead</p><div class=body>{BODY}</div></div></body>", ["Title", "Lead"]),
    (f"<body><div><a href=/>Home</a> <a href=/b>News</a></div><h1>Title</h1><p>Lead</p><div>{BODY}</div></body>", ["Title", "Lead"]),
    (f"<body><div class=top><h1><a href=/1>Title</a></h1></div><div>{BODY}</div></body>", ["Title"]),
    (f"<body><header>Site</header><article><header><h1>Title</h1><p>Standfirst</p></header>{BODY}</article></body>", ["Title", "Standfirst"]),
    (f"<article><section class=side-effects><h2 id=discussion>Risks</h2><p>Few</p></section>{BODY}</article>", ["Risks", "Few"]),
    (f"<article><div class=share-buttons>Share</div><div class='box related'>More</div><p class=side>Ad</p>{BODY}</article>", []),
    (f"<body><div class=site-header>Site</div><div class=entry-header><h1>Title</h1></div><div>{BODY}</div></body>", ["Title"]),
])
def test_all_article_text_stays(page, kept):
    assert html_text.main_text(page, html_text.container_path(page)).split("\n\n") == [*kept, LONG.strip()]


def test_pages_of_a_host_outvote_one_page(spark):
    usual = f"<body><div class=story>{BODY}</div></body>"
    odd_one = f"<body><div class=story><p>Short story.</p></div><div class=extra>{BODY}</div></body>"
    rows = [(k, "http://a.example/x", usual, "extra") for k in range(3)] + [(3, "http://a.example/y", odd_one, ""), (4, "http://b.example/y", odd_one, "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = {r.page_id: r.text for r in html_text.extract(pages).collect()}
    assert found[3] == "Short story." and found[4] == f"Short story.\n\n{LONG.strip()}" and found[0] == LONG.strip()
    assert html_text.extract(pages.limit(0)).collect() == []
