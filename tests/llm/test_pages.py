"""The page operators on small invented pages."""

import base64
import hashlib
import random
import tempfile

import zstandard
from pyspark.sql import functions as F

from affinity.llm import archives, extraction, url_filter

PAGES = "page_id bigint, url string, html string, host string"


def test_archive_round_trip_and_single_reads(spark):
    same = "<p>é</p>" * 50
    rows = [(1, "http://a/", same), (2, "http://b/\r\nX: y", same), (3, None, None), (4, "http://c/", ""), (5, "u", "<b>\r\n\r\n</b>" * 9000), (None, "n", "n")]
    pages = spark.createDataFrame([(*r, "h") for r in rows + [rows[4]]], PAGES).repartition(2)
    folder = "file://" + tempfile.mkdtemp(prefix="archive-")
    index = archives.write_archive(pages, folder, "2020-01-01T00:00:00Z", frame_bytes=2000)
    got = {r["page_id"]: r for r in archives.read_records(index).collect()}
    assert archives.read_records(index).count() == 7
    for page_id, _, html in rows:
        payload = (html or "").encode()
        r = got[page_id]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert r["payload"] == (None if page_id in (1, 3) else payload)
    assert {i: r["refers_to"] for i, r in got.items()} == {1: 2, 2: None, 3: 4, 4: None, 5: None, None: None}
    assert [r["page_id"] for r in archives.read_records(index.where("page_id = 4")).collect()] == [4]
    for name in {r["bundle"] for r in index.collect()}:
        with open(name.removeprefix("file://"), "rb") as f:
            data = f.read()
        frames = archives.seek_table(name)
        whole = zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()
        assert len(whole) == sum(size for _, _, size in frames)
        assert all(len(zstandard.ZstdDecompressor().decompress(data[at : at + n])) == size for at, n, size in frames)


ARTICLE = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href=x>Menu</a></nav>
<div class="cookie-notice">We use cookies</div><article><h1>Head&amp;line</h1><p>First <b>bo</b>ld
 text<p>second &eacute;<br>line<aside>more</aside><div class="ad">buy</div><script>var t="</p>";</script>
<form><input><button>Go</button></form><p>End.</p></article><section id="comments"><p>Nice one</p></section><footer>&copy;</footer></body></html>"""
TEXT = "Head&line First bold text second é line End."


def test_main_text_leaves_out_what_is_no_content():
    assert extraction.main_text(ARTICLE) == TEXT
    bare = ARTICLE.replace("<article>", '<div class="entry">').replace("</article>", "</div>")
    assert extraction.main_text(bare) == TEXT
    assert [extraction.main_text(t) for t in (None, "", "<p>", "<", "<!-- x")] == ["", "", "", "<", ""]


def test_content_inside_of_clutter_is_kept():
    body = "some words of text " * 20
    article = f"<article><p>{body}</p></article>"
    comments = f'<section id="comments"><article><p>{"I agree " * 90}</p></article></section>'
    controls = '<label>Find</label><input><button>Go</button><nav>Home</nav>'
    pages = [
        f"<body><form id=aspnetForm>{controls}<div><p>{body}</p></div></form></body>",
        f"<body><form>{controls}{article}{comments}</form></body>",
        f'<body><div class="widget">{article}</div><p>One more link</p></body>',
        f'<body><div class="page has-sidebar"><p>{body}</p></div><div class="sidebar-left">Ads</div></body>',
        f'<body><div class="no-sidebar"><p>{body}</p></div>{comments}</body>',
        f"<body><p>{body}</p><form><p>Write to us</p></form></body>",
    ]
    assert [extraction.main_text(p) for p in pages[:2] + pages[3:]] == [body.strip()] * 5
    assert body.strip() in extraction.main_text(pages[2])


def test_text_after_ordinary_tags_is_kept():
    pages = {
        '<p>one two three</p><svg width="3" /><p>four five</p>': "one two three four five",
        "<p>one two three</p><svg><text>no</text></svg><select-x>four</select-x><p>five</p>": "one two three four five",
        '<article><ul><li class="share">Share it<li>one two<li>three</ul><p>four</p></article>': "one two three four",
        '<article><table><tr><td class="ad">Buy<td>one two<tr><td>three</table><p>four</p></article>': "one two three four",
    }
    assert {html: extraction.main_text(html) for html in pages} == pages


def test_no_other_stretch_scores_higher():
    rng = random.Random(6)
    weights = extraction.Weights()
    for _ in range(200):
        parts = [" ".join(["word"] * rng.randint(0, 6)) + "<a>x</a>" * rng.randint(0, 5) + "<hr>" * rng.randint(0, 9) for _ in range(8)]
        page = extraction.blocks("".join(f"<div>{p}</div>" for p in parts))
        scores = [weights.word * len(b.text.split()) + sum(weights.tags.get(t, weights.other_tag) for t in b.tags) for b in page]
        stretches = [(i, j) for i in range(len(page)) for j in range(i, len(page) + 1)]
        text = lambda i, j: " ".join(b.text for b in page[i:j] if b.text)
        best = max(sum(scores[i:j]) for i, j in stretches)
        assert extraction.main_text("".join(f"<div>{p}</div>" for p in parts), weights) in {
            text(i, j) for i, j in stretches if sum(scores[i:j]) > best - 1e-9
        }


def test_links_around_the_content_are_left_out_by_score():
    links = "".join(f"<div><a href=/{i}>go</a></div>" for i in range(9))
    page = f"<body>{links}<div><p>{'some words of text ' * 20}</p><p>and more</p></div>{links}</body>"
    assert extraction.main_text(page) == ("some words of text " * 20 + "and more")


def test_extraction_keeps_every_row(spark):
    rows = [(1, "u", ARTICLE, "h"), (1, "u", ARTICLE, "h"), (2, None, None, None), (None, "v", "", "h")]
    pages = spark.createDataFrame(rows, PAGES)
    for weights in (extraction.fit_weights(pages), extraction.fit_weights(pages.where("false"))):
        got = extraction.extract_main_text(pages, weights).collect()
        assert sorted(r["text"] for r in got) == ["", "", TEXT, TEXT]


RULES = {"net/": "block", "example.net/en/": "allow"}


def test_rules_and_hosts(spark):
    urls = {
        "http://A.Example.NET/en/1?q#f": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://a.example.net/de/": ("a.example.net", "/de/", "net/", "block"),
        "http://myexample.net#x": ("myexample.net", "", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://É.org?x=http://b.net/": ("É.org", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, None, "clash") for i, u in enumerate(urls)], PAGES)
    got = {r["page_id"]: tuple(r)[1:] for r in url_filter.judge_urls(pages, RULES).collect()}
    assert [got[i] for i in range(len(urls))] == list(urls.values())
    assert url_filter.judge_urls(pages.where("false"), RULES).count() == 0


def test_cascade_is_exact_for_every_key(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("host"), "id").alias("key"), (F.col("id") % 7 == 0).alias("listed"))
    cascade = url_filter.BloomCascade(keys)
    assert len(cascade.levels) > 1
    assert keys.where(cascade.contains(F.col("key")) != F.col("listed")).count() == 0
