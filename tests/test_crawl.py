"""Tests for extracting fields and links from crawled pages and building the article table. All pages are synthetic."""

import re
from datetime import datetime
from html import unescape

import pytest
from clickrank.plans import site
from clickrank.sources.tables import load
from tests.comparing import assert_rows, read_job_report, rows_of
from tests.odd_tables import numbered, read_table_rows, write_table

BASE_URL = "http://economy.daily.example"
PUBLISHED = datetime(2017, 5, 30, 7, 5)


def url(news_id: object, day: int = 30) -> str:
    return f"{BASE_URL}/2017-05-{day}/{news_id}.html"


def at(minute: int) -> datetime:
    return datetime(2017, 6, 1, 0, minute)


def page(
    body: str = "<p>body</p>",
    title: str = "Title_Economy_Daily",
    date: str = "2017年5月30日 7:05",
) -> str:
    return (
        f"<html><head><title>{title}</title></head><body><div class='artInfo'>\n {date} <a>source</a></div>"
        f'<dl class="media_pic"><dt><img alt=""><img src="1.jpg"></dt></dl><div class="text">{body}</div></body></html>'
    )


def links(*targets: str) -> str:
    return "".join(f'<a href="{target}">more</a>' for target in targets)


def article(news_id: str, body: str) -> tuple:
    return news_id, "Title", PUBLISHED, body, "economy", "1.jpg", url(news_id)


def test_page_fields_are_parsed_from_html(spark, tmp_path):
    bodies = {
        "<p> a &amp; b&#20013;<b>bold</b>c<br>d</p>\n<P CLASS=lead>e</P>": " a & b中\nc\nd\ne",
        "<p>one<p>two<div class='ad'><p>advert</p></div><p>1 < 2": "one\ntwo\n1 < 2",
        "<!-- <p>hidden</p> --><script>'</div><p>code</p>'</script><p>a<!-- cut -->b</p>": "a\nb",
        "loose<p></p><ul><li><p>nested</p></li></ul>": None,
    }
    cases = {
        page(markup): ("Title", PUBLISHED, body, "1.jpg")
        for markup, body in bodies.items()
    }
    cases[page(title="_Daily", date="2017年2月30日 7:05")] = ("", None, "body", "1.jpg")
    cases[page(title="", date="<b>new</b> 2017年5月30日 7:05")] = (
        None,
        None,
        "body",
        "1.jpg",
    )
    for html_without_fields in (
        None,
        "",
        "<body><svg><title>icon</title></svg><div class='text foot'><p>x</p><![bad",
    ):
        cases[html_without_fields] = (None, None, None, None)
    write_table(
        tmp_path, "crawl_pages", numbered((url(5), at(0), html) for html in cases)
    )
    assert_rows(
        site.page_fields(spark, str(tmp_path)),
        numbered(("5", "economy", *fields) for fields in cases.values()),
    )


# Synthetic malformed or unusual markup, mapped to the expected paragraph text when it is placed between "a" and "b".
EDGE_CASE_MARKUP = {
    "<![foo]>": "a\nb",
    "<![CDATA[x]]>": "a\nb",
    "<?x ?>": "a\nb",
    "<!-->": "a\nb",
    "<!-- x --!>": "a\nb",
    f"&#{'9' * 5000};": "a\ufffdb",
    f"&#{'0' * 5000}65;": "aAb",
    f"<i title='&#{'9' * 5000};>'></i>": "a\nb",
    f"<textarea></p>{links(url(99))}</textarea>": "a\nb",
    f"<script>{links(url(99))}</script x>": "a\nb",
    "<svg><title/></svg>": "a\nb",
    f"<svg><script/><script>s = '{links(url(99))}'</script></svg>": "a\nb",
    f"<script><!-- document.write('<script></script>{links(url(99))}') --></script>": "a\nb",
    f"<script><!-- {links(url(99))}</script>": "a\nb",
    "<script><!--><script></script>": "a\nb",
}


@pytest.fixture
def odd_pages(tmp_path) -> str:
    """Write one page per markup edge case, with the markup mid-paragraph followed by a link to the next page."""
    pages = [(BASE_URL, at(0), "".join(EDGE_CASE_MARKUP) + links(url(0)))]
    for i, markup in enumerate(EDGE_CASE_MARKUP):
        html = page(f"<p>a{markup}b</p><p>end</p>{links(url(i + 1))}").replace(
            '"text">', '"text"/>'
        )
        pages.append((url(i), at(1), html))
    write_table(tmp_path, "crawl_pages", numbered(pages))
    write_table(tmp_path, "site_news", [])
    return str(tmp_path)


def test_text_after_edge_case_markup_is_preserved(spark, odd_pages):
    expected = [
        (str(i), f"{text}\nend") for i, text in enumerate(EDGE_CASE_MARKUP.values())
    ]
    for query in (
        site.page_fields,
        site.crawl_to_articles,
        site.upsert_recrawled_articles,
    ):
        assert_rows(
            query(spark, odd_pages).select("news_id", "body").dropna(), expected
        )


def test_links_after_edge_case_markup_are_preserved(spark, odd_pages):
    assert_rows(
        site.crawl_frontier(spark, odd_pages), [(url(len(EDGE_CASE_MARKUP)), 1, at(1))]
    )
    assert_rows(
        site.crawl_depths(spark, odd_pages).filter("depth > 0"),
        [(url(n), n + 1, True) for n in range(5)],
    )


def test_script_and_textarea_links_are_ignored_after_unclosed_svg(spark, tmp_path):
    script = f"<script>s = '{links(url(98))}'</script>"
    textarea = f"<div><textarea>{links(url(99))}</textarea>"
    write_table(
        tmp_path,
        "crawl_pages",
        [(1, BASE_URL, at(0), f"<svg><path>{script}{textarea}{script}{links(url(1))}")],
    )
    assert_rows(site.crawl_frontier(spark, str(tmp_path)).select("url"), [(url(1),)])


def test_query_parameters_are_not_decoded_as_html_entities(spark, tmp_path):
    write_table(
        tmp_path,
        "crawl_pages",
        [(1, BASE_URL, at(0), links(f"{url(1)}?a&copy=1&region=2&amp;b=&#51;"))],
    )
    assert_rows(
        site.crawl_frontier(spark, str(tmp_path)).select("url"),
        [(f"{url(1)}?a&copy=1&region=2&b=3",)],
    )


def test_sample_page_fields_match_regex_extraction(spark, medium_dir):
    def extract_first(pattern: str, html: str) -> str | None:
        match = re.search(pattern, html, re.S)
        return match and match[1]

    expected = []
    for fetch_id, _, _, html in read_table_rows(medium_dir, "crawl_pages"):
        html = re.sub(
            r'<script>.*?</script>|<!--.*?-->|<div class="(ad|video)">.*?</div>',
            "",
            html or "",
            flags=re.S,
        )
        paragraphs = re.findall(
            r"<p[^>]*>(.*?)</p>",
            extract_first(r'class="text">(.*?)</div>', html) or "",
            re.S,
        )
        nodes = [
            node
            for text in paragraphs
            for node in re.split(r"<b>.*?</b>|<br>", text, flags=re.S)
            if node
        ]
        fields = (
            extract_first("<title>([^_<]*)", html),
            "\n".join(nodes) or None,
            extract_first('media_pic.*?src="(.*?)"', html),
        )
        expected.append((fetch_id, *(field and unescape(field) for field in fields)))
    assert_rows(
        site.page_fields(spark, medium_dir).select(
            "fetch_id", "title", "body", "img_href"
        ),
        expected,
    )


def write_recrawls(data_dir) -> str:
    fetches = [
        ("1", 5, "changed"),
        ("2", 3, "middle"),
        ("2", 9, "tied"),
        ("2", 9, "last"),
        ("2", 1, "first"),
    ]
    pages = [
        (url(news_id), at(minute), page(f"<p>{body}</p>"))
        for news_id, minute, body in fetches
    ]
    pages += [
        (url(2), at(0), None),
        (url(2), at(20), page(date="today")),
        (url(4, day=29), at(0), page()),
    ]
    write_table(data_dir, "crawl_pages", numbered(pages))
    write_table(
        data_dir, "site_news", [article("1", "stored"), article("3", "untouched")]
    )
    return str(data_dir)


def test_new_articles_are_added_once(spark, tmp_path):
    data_dir = write_recrawls(tmp_path)
    expected = [
        article("1", "stored"),
        article("2", "first"),
        article("3", "untouched"),
    ]
    for expected_report in (
        {"added": 1, "quarantine": 2},
        {"added": 0, "quarantine": 0},
    ):
        assert_rows(site.crawl_to_articles(spark, data_dir, data_dir), expected)
        assert read_job_report(tmp_path) == expected_report
    quarantine_df = spark.read.parquet(f"{data_dir}/quarantine").select(
        "fetch_id", "reason"
    )
    assert_rows(quarantine_df, [(6, "missing_title"), (7, "missing_pub_date")])
