"""Data-driven selectors and selector inference from crawled pages. All pages are synthetic."""

from html.parser import HTMLParser

import pyarrow.parquet as pq
from clickrank.operators import templates
from clickrank.plans import site
from clickrank.sources.tables import load
from tests.comparing import assert_rows, rows_of
from tests.odd_tables import numbered, write_table
from tests.test_crawl import article, at, page


class TextNodeParser(HTMLParser):
    """Collect (path, text) pairs for a page's text nodes. Assumes all elements are closed."""

    def __init__(self, html: str):
        super().__init__()
        self.open, self.found = [], []
        self.feed(html)

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag not in ("br", "img", "meta"):
            self.open.append(
                ".".join(filter(None, [tag, dict(attributes).get("class")]))
            )

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("br", "img", "meta"):
            self.open.pop()

    def handle_data(self, text: str) -> None:
        if text.strip(" \t\n\f\r") and self.open[-1] != "script":
            self.found.append((">".join(self.open[-2:]), text))


def test_path_statistics_handle_fragments_boilerplate_and_ties(frame):
    pages = [
        (
            "http://A.example/1",
            "bare<ul><li>one<li class=''>two</ul><style>p {}</style><p>ab<!-- -->&amp;<b>　</b> ",
        ),
        (
            "http://a.example/2",
            "<html class=x><title>T</title><body class='y z'><p>ab</p><p>ab</p></body></html>",
        ),
        ("http://a.example/3", "<ul><li>one</li></ul>"),
        ("no host", "<i>𠀀𠀀</i><b>ab</b>"),
        ("http://b.example/", None),
    ]
    totals = templates.compute_path_totals(
        frame(numbered((url, at(0), html) for url, html in pages), "crawl_pages")
    )
    assert_rows(
        templates.compute_path_statistics(totals),
        [
            ("a.example", "html>body", 1, 1, 4, False),
            ("a.example", "ul>li", 2, 2, 6, True),
            ("a.example", "body>p", 1, 2, 3, False),
            ("a.example", "p>b", 1, 1, 1, False),
            ("a.example", "head>title", 1, 1, 1, False),
            ("a.example", "body.y z>p", 1, 1, 2, False),
            ("", "body>b", 1, 1, 2, True),
            ("", "body>i", 1, 1, 2, False),
        ],
    )


def build_magazine_page(post_id: int) -> str:
    """Build a page whose logo, site name and teaser list precede the article's image, title and date."""
    teasers = (
        f"<li><h3>Post {n}</h3><i>2017年4月1日 1:{n}</i><img src=t{n}.png></li>"
        for n in (post_id + 1, post_id + 2)
    )
    return (
        f"<title>Magazine</title><header><img src=logo.png><h1>Magazine</h1></header><ul>{''.join(teasers)}</ul>"
        f"<main><h2>Post {post_id}</h2><time>2017年5月30日 7:{post_id}</time><div class=lead><img src={post_id}.png></div>"
        f"<p>{f'The long story of post {post_id}. ' * 3}</p></main>"
    )
