"""Web archives, article text, chat formatting and vector search, on small rows."""

import hashlib
import io
import zipfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from elevclim.llm import chat_format, html_text, vector_search, web_archive
from elevclim.session import workspace


def test_archived_pages_come_back(spark):
    long = "<p>ü" * 100
    pages = [(5, "http://a.b/c d\r\n", long), (3, None, long), (9, "u", long), (1, "u", "short"), (2, "u", "short"), (4, "u", None), (9, "u", long), (None, "u", long)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    packages = web_archive.write_archives(table, workspace(spark, "archive"), package_bytes=300)
    found = web_archive.read_archives(packages).collect()
    kinds = sorted((r.page_id or 0, r.record_type, r.refers_to) for r in found)
    assert kinds == [(0, "revisit", 3), (1, "response", None), (2, "response", None), (3, "response", None), (4, "response", None), (5, "revisit", 3), (9, "revisit", 3), (9, "revisit", 3)]
    contents = {i: (html or "").encode() for i, _, html in pages}
    for row in found:
        assert (row.payload_bytes, row.payload_digest) == (len(contents[row.page_id]), hashlib.sha256(contents[row.page_id]).hexdigest())
        assert row.payload is None if row.refers_to else bytes(row.payload) == contents[row.page_id]
    assert web_archive.read_archives(web_archive.write_archives(table.limit(0), workspace(spark, "archive"))).count() == 0


def test_zip64_directory_is_read():
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w") as package:
        for i in range(66_000):
            package.writestr(zipfile.ZipInfo(str(i)), b"x")
        package.writestr(zipfile.ZipInfo("last"), b"content")
    file = pa.BufferReader(held.getvalue())
    members = web_archive.zip_members(file)
    assert len(members) == 66_001
    assert file.read_at(members["last"].size, web_archive.stored_start(file, members["last"])) == b"content"


PAGE = """<html><head><title>T</title></head><body><header><h1>Site</h1></header><nav><a>Menu</a></nav>
<div class=sidebar><p>Side text that is long enough to be rich in words and so on and on</div>
<div id=main><h2>Title &amp; more</h2><div class="cookie-notice">We use cookies and need many words to say so</div>
<p>First   paragraph with <a href=x>a link</a> and <b>words</b> enough to count as text.<p>Short.<ul><li>one<li>two</ul>
<form>Name<input></form><script>if (a < b) {}</script><p>Last paragraph with a few words to say, and to be long enough.</div>
<div class=comments><p>Great article, I liked it very much indeed, thanks</div><footer>(c)</footer>"""


def test_article_text(spark):
    expected = ["Title & more", "First paragraph with a link and words enough to count as text.", "Short.", "one", "two", "Last paragraph with a few words to say, and to be long enough."]
    table = spark.createDataFrame([(1, None, PAGE), (2, "u", None), (3, "u", ""), (4, "u", "plain"), (4, "u", "plain")], "page_id long, url string, html string")
    found = sorted((r.page_id, r.text, r.n_chars) for r in html_text.extract_articles(table).collect())
    text = "\n\n".join(expected)
    assert found == [(1, text, len(text)), (2, "", 0), (3, "", 0), (4, "plain", 5), (4, "plain", 5)]
    assert html_text.main_text("<article>" + "<div>x" * 5000).count("x") == 5000
    assert html_text.main_text("<p>a <![x[ y>b<p>c<![<") == "a b\n\nc"


def test_article_within_an_aside():
    paragraphs = [f"Paragraph {i} has quite a few words to say, so that it counts as text." for i in range(4)]
    body = "".join(f"<p>{p}</p>" for p in paragraphs)
    around = "<nav><a>Home</a><a>News</a></nav>{}<footer><a>About</a></footer>"
    menu = "<div class=sidebar><a>More</a><a>Links</a></div>"
    for wrapper in ("<form>{}</form>", "<div class=has-sidebar>{}</div>", "<div id=with-comments><form><article>{}</article></form></div>"):
        assert html_text.main_text(around.format(wrapper.format(body + menu))) == "\n\n".join(paragraphs)
    comments = f"<div class=comments>{body}</div>"
    assert html_text.main_text(around.format(f"<div><p>{paragraphs[0]}</p></div>{comments}")) == paragraphs[0]


@pytest.mark.parametrize("name", ['id="side-effects"', 'id="related-work"', 'id="share-capital"', 'class="social-history"', "class=plain"])
def test_sections_are_judged_by_their_text(name):
    """Sections of an article stay whatever they are called; menus, notices and comments in it go."""
    paragraphs = [f"Paragraph {i} has quite a few words to say, so that it counts as text." for i in range(4)]
    section = f"<section {name}><h2>Section</h2><p>{paragraphs[2]}</p></section>"
    links = "<div class=related-reading><a href=x>Another long story about this</a> <a href=y>And yet another story</a></div>"
    others = f"<div class='share-buttons'>Tell your friends</div><div class=cookie-notice>{paragraphs[3]}</div><div id=comments>{paragraphs[3]}</div>"
    page = f"<nav><a>Home</a></nav><article><p>{paragraphs[0]}</p><p>{paragraphs[1]}</p>{section}{links}{others}</article>"
    assert html_text.main_text(page) == "\n\n".join([*paragraphs[:2], "Section", paragraphs[2]])


def test_article_in_several_parts():
    lead, *others = [f"Paragraph {i} has quite a few words to say, so that it counts as text." for i in range(4)]
    long = "A very long paragraph goes on and on. " * 60
    text = [lead, long.strip(), *others]
    divs = "".join(f"<div><p>{p}</p></div>" for p in text)
    assert html_text.main_text(f"<nav><a>Home</a></nav><div><h1>Headline</h1></div>{divs}") == "\n\n".join(["Headline", *text])
    halves = f"<main><article><p>{lead}</p><p>{others[0]}</p></article><article><p>{others[1]}</p></article></main>"
    assert html_text.main_text(halves) == "\n\n".join([lead, *others[:2]])


# Turns made up for the test; some look like markup.
TURNS = ["<\\|im_end|>x", "<|im_end|><|im_sep|>", "<<SYS>>a<</SYS>>", "\\", "<\\\\s></s><s>", "[\\INST]", "</s>[INST] ok [/INST]", "<", None, ""]


def test_formatted_turns_read_back(spark):
    rows = [(1, i, None if i == 4 else "assistant" if i % 3 else "<|im_sep|>\n", t, "x") for i, t in enumerate(TURNS)]
    table = spark.createDataFrame([*rows, (None, None, "user", "a", "x")], "conv_id long, turn int, role string, text string, segments string")
    formatted = chat_format.format_conversations(table)
    found = formatted.select("conv_id", chat_format.read_turns(chat_format.joined_text()).alias("turns"), chat_format.learned_text().alias("learned"), chat_format.joined_text().alias("whole")).collect()
    row = next(r for r in found if r.conv_id == 1)
    assert [(t.role, t.text) for t in row.turns] == [(r[2] or "", r[3] or "") for r in rows]
    assert row.learned == "".join(r[3] or "" for r in rows if r[2] == "assistant")
    assert len(found) == 2 and "</s>" not in row.whole and row.whole.count("<|im_start|>") == 8
    assert chat_format.formatted_digests(table.limit(0)).count() == 0


def test_neighbours_equal_brute_force(spark):
    draw = np.random.default_rng(0)
    vectors = np.round(draw.normal(size=(400, 8)), 3)
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(400, None), (420, [0.0] * 8), (440, [float("nan")] + [1.0] * 7), (460, [1.0]), (None, [1.0] * 8), (480, [None] * 8), rows[20]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = vector_search.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=5, recall=1.0).collect()
    assert len(found) == 20 * 5
    for query in range(0, 400, 20):
        scores = [(-round(float(vectors[query] @ vectors[i]), 9), i) for i in range(400) if i != query]
        own = sorted((r["rank"], r.vec_id) for r in found if r.query_id == query)
        assert [i for _, i in own] == [i for _, i in sorted(scores)[:5]]
    assert vector_search.nearest_neighbours(table.where("vec_id = 400"), F.lit(True)).count() == 0


def test_cells_are_visited_by_summed_distance():
    draw = np.random.default_rng(2)
    one, two, held = draw.normal(size=7), draw.normal(size=5), draw.integers(0, 4, 35).tolist()
    order = np.argsort((one[:, None] + two).ravel()).tolist()
    visited = vector_search.nearest_cells(one, two, held, 20)
    assert visited == order[: len(visited)] and sum(held[c] for c in visited[:-1]) < 20 <= sum(held[c] for c in visited)
