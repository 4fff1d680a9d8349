"""Web-page operators on pages made up for the tests."""

import hashlib

from pyspark.sql import functions as F

from fleetplan.llm.maintext import main_text
from fleetplan.llm.warc import archived_pages, index_archives, joined_ranges, read_records, write_archives

ARTICLE = "<h1>A title</h1><p><b>First  part &amp; more.<br><p>Second\npart.</p><p>Of.</p>"
PAGE = (
    "<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a href=/a>Menu</a></nav>"
    "<div class='cookie-notice'>We use cookies on this page for many good reasons.</div><article>" + ARTICLE + "</article>"
    "<section id=comments><p>A long comment by some reader about the article above.</p></section><footer>&copy; us"
)


def test_main_text_leaves_the_rest_of_the_page():
    assert main_text(PAGE) == "A title\nFirst part & more.\nSecond part.\nOf."
    assert [main_text(x) for x in (None, "", "<nav>a</nav>", "just text")] == ["", "", "", "just text"]


def test_main_text_keeps_all_sections_of_an_article():
    first, second = ["Long running text. " * 20] * 3, ["Shorter text. " * 14] * 2
    section = lambda title, texts: f"<section><h2>{title}</h2>" + "".join(f"<p>{t}</p>" for t in texts) + "</section>"
    inner = "<p>A lead.</p><div>" + section("One", first) + "</div>" + section("Two", second)
    lines = ["The title", "A lead.", "One", *first, "Two", *second]
    menu = "<nav><a href=/a>Menu</a></nav>"
    for page in (
        f"{menu}<article><h1>The title</h1>{inner}</article><footer>us</footer>",
        f"{menu}<main><div><h1>The title</h1></div><article>{inner}</article></main><footer>us</footer>",
        f"{menu}<div><div><h1>The title</h1></div><div>{inner}</div></div><footer>us</footer>",
    ):
        assert main_text(page) == "\n".join(line.strip() for line in lines)


def test_main_text_reads_wrappers_with_misleading_names():
    text = "Running text of the article. " * 9
    article = f"<h1>The title</h1><p>{text}</p><p>{text}</p>"
    replies = f"<div id=comments><p>{text * 9}</p></div>"
    rest = "<div class=sidebar><p>Some other text.</p></div>"
    for page in (
        f"<div class='content has-sidebar'>{article}{rest}</div>",
        f"<div id='page-header-and-body'><article>{article}</article>{rest}{replies}</div>",
        f"<form action=/><div>{article}</div>{rest}<input></form>",
        f"<article><div class=article-header><h1>The title</h1></div><p>{text}</p><p>{text}</p></article>{replies}",
    ):
        assert main_text(page) == f"The title\n{text.strip()}\n{text.strip()}"


def test_main_text_leaves_the_header_of_the_site():
    text = "Running text of the article. " * 9
    site = "<header><h1>Site name</h1><p>Its tagline, on every page.</p></header>"
    body = f"<p>{text}</p><p>{text}</p>"
    for page, title in (
        (f"{site}<div>{body}</div>", ""),
        (f"<div id=page>{site}<div><h2>The title</h2>{body}</div></div>", "The title\n"),
        (f"{site}<div><header><h1>The title</h1></header>{body}</div>", "The title\n"),
        (f"{site}<article><header><h1>The title</h1></header><div>{body}</div></article>", "The title\n"),
    ):
        assert main_text(page) == f"{title}{text.strip()}\n{text.strip()}"


def test_archives_keep_large_and_missing_ids(spark, tmp_path):
    page, big = "<p>" + "text " * 400, (1 << 60) + 1
    pages = [(big, "u", page), (big - 2, "v", page), (None, None, page), (None, "w", "short"), (5, "x", None), (5, "x", None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = archived_pages(spark, str(tmp_path)).collect()
    got = sorted(((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in found), key=str)
    n = len(page)
    assert got == sorted([
        (big, n, "response", None), (big - 2, n, "revisit", big), (None, n, "revisit", big), (None, 5, "response", None),
        (5, 0, "response", None), (5, 0, "response", None),
    ], key=str)
    digests = {r.payload_digest for r in found}
    assert digests == {hashlib.sha1(t.encode()).hexdigest() for t in (page, "short", "")}


def test_archives_give_back_every_payload(spark, tmp_path):
    long = b"<p>" + b"x\r\n\r\nWARC/1.1 " * 200
    pages = [(1, "u", long), (2, "u\r\nv", long), (3, "", b"short"), (4, "w", b"short"), (5, "", b""), (6, "z", bytes(range(256)) * 9)]
    table = spark.createDataFrame(pages, "record_id long, url string, payload binary")
    index = index_archives(spark, write_archives(spark, table, str(tmp_path))).cache()
    found = {r.record_id: r for r in read_records(spark, index).collect()}
    assert (found[1].record_type, found[1].refers_to) == ("revisit", 2)
    for record_id, _, payload in pages[1:]:
        assert found[record_id].record_type == "response" and bytes(found[record_id].payload) == payload
        assert found[record_id].digest == hashlib.sha1(payload).hexdigest()
    some = read_records(spark, index.filter(F.col("record_id").isin(3, 6)))
    assert {r.record_id for r in some.collect()} == {3, 6}


def test_close_ranges_are_read_together():
    assert [r[:2] for r in joined_ranges([(10, 5), (0, 10), (10_000_000, 5)])] == [(0, 15), (10_000_000, 10_000_005)]


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert archived_pages(spark, str(tmp_path)).count() == 0
