"""Page text on hand-written pages, and piece ids against the SentencePiece library."""

import time

import pyarrow as pa
import pytest
import sentencepiece

from bizlens.llm import html_text, pieces

ARTICLE = "<p>" + "The harbour was quiet that morning, and the boats lay still. " * 4 + "</p>"


def test_main_text_leaves_out_everything_around_the_article():
    # A made-up page.
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><a href='/'>Home</a></nav>"
        f"<div class='sidebar'><p>Popular posts</p></div><article><h1>Fish &amp; chips</h1>{ARTICLE}<p>One\n  more   line.</p></article>"
        "<div class='comments'><p>First! " + "I really disagree with all of this. " * 20 + "</p></div><footer>Imprint</footer>"
        "<script>var x = '<p>no</p>';</script></body></html>"
    )
    body = ("The harbour was quiet that morning, and the boats lay still. " * 4).strip()
    assert html_text.main_text(page) == f"Fish & chips\n{body}\nOne more line."


@pytest.mark.parametrize("wrap", ["{}", "<div class='x0'>{}</div>", "<table><tr><td>{}</td></tr></table>"])
def test_density_finds_the_article_without_telling_names(wrap):
    # A made-up page: neither tags nor class names say what is a menu, a comment or a footer.
    links = "".join(f"<li><a href='/{i}'>Section {i}</a></li>" for i in range(12))
    long = [f"Paragraph {i} tells at some length what happened on the river, who saw it, and why it mattered to the town. " * 3 for i in range(8)]
    sections = ["".join(f"<p>{text}</p>" for text in part) for part in (long[:5], long[5:])]
    comments = "".join(f"<div><b>Reader {i}</b> <i>3 May</i> <a href='#'>Reply</a> <span>Nice one.</span></div>" for i in range(4))
    page = (
        f"<div class='x1'><ul>{links}</ul></div>"
        f"<div class='x2'><h1>The river</h1><div>{sections[0]}<ul>{links}</ul></div><h2>Later</h2><div>{sections[1]}<p>The end.</p></div></div>"
        f"<div class='x3'>{comments}</div><div class='x4'>Example Press, all rights reserved <a href='/i'>Imprint</a></div>"
    )
    want = ["The river", *long[:5], "Later", *long[5:], "The end."]
    assert html_text.main_text(f"<html><body>{wrap.format(page)}</body></html>") == "\n".join(x.strip() for x in want)


@pytest.mark.parametrize("tag", ["article", "div", "main"])
@pytest.mark.parametrize("wrap", ["div class='has-sidebar'", "div class='no-sidebar wide'", "div id='with-banner'", "form action='/'"])
def test_wrappers_around_the_article_are_kept(wrap, tag):
    # A made-up page, wrapped as a whole in an element that is named after something beside the article.
    text = "A long line about the river and the town that lives from it, told by those who know both. " * 4
    page = (
        f"<html><body><{wrap}><nav><a href='/'>Home</a></nav><{tag}><h1>The river</h1><p>{text}</p><p>{text}</p></{tag}>"
        f"<div class='sidebar'><p>Most read this week, chosen by the editors of the paper.</p></div></{wrap.split()[0]}>"
        "<div class='comments'><p>Nice one, thank you for this.</p></div></body></html>"
    )
    assert html_text.main_text(page) == f"The river\n{text.strip()}\n{text.strip()}"
    within = page.replace("<html><body>", "<html><body><main>").replace("</body>", "</main></body>")
    assert html_text.main_text(within) == html_text.main_text(page)


@pytest.mark.parametrize("page", [None, "", "   ", "<html></html>", "<!-- only", "<", "</div></p>"])
def test_pages_without_text(page):
    assert html_text.main_text(page) in ("", "<")


def test_page_table_keeps_other_columns_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, None, "a"), (1, f"<body>{ARTICLE}</body>", None)], "page_id long, html string, tag string")
    got = html_text.with_main_text(rows).collect()
    assert sorted(len(r.text) > 100 for r in got) == [False, True] and {r.tag for r in got} == {"a", None}
    assert html_text.with_main_text(rows.limit(0)).count() == 0


def test_pieces_equal_the_library(spark):
    texts = [
        None, "", " ", "   two  spaces  ", "plain words, and plain words again", "tab\tand\nnew line", "▁marked▁ text ▁▁",
        "日本語のテキスト und Straße", "é   ﬁne ​ x", "🙂🙂 <s> </s> <unk>", "x" * 5000, "word " * 20000, "\x00 zero \x01",
    ]
    model = pieces.model_path()
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = spark.createDataFrame(list(enumerate(texts)) + [(4, texts[4])], "doc_id long, text string")
    got = pieces.with_pieces(rows, model).collect()
    assert len(got) == len(texts) + 1
    for row in got:
        want = library.encode(texts[row.doc_id] or "")
        assert list(row.token_ids) == want and row.decoded == library.decode(want)
    assert pieces.with_pieces(rows.limit(0), model).count() == 0


def test_workers_keep_no_chunks_after_their_task(spark):
    model = pieces.model_path()
    rows = spark.range(0, 4000, 1, 16).selectExpr("id AS doc_id", "concat('word', id, ' and more') AS text")
    assert pieces.with_pieces(rows, model).agg({"doc_id": "count"}).first()[0] == 4000

    def kept(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"chunks": pa.array([len(pieces._table(model).ids)], pa.int64())})

    assert {r.chunks for r in spark.range(0, 16, 1, 16).mapInArrow(kept, "chunks long").collect()} == {0}


def _page(inside, outside=""):
    return f"<html><body><div class=menu><a href=a>Home</a><a href=b>News</a></div><article>{inside}</article>{outside}</body></html>"


def _paragraph(word):
    return f"<p>{(word + ' ') * 60}</p>"


def test_stray_quotes_hide_no_text():
    for start in ('<p class="a"">', "<p title=Reader's>", "<p class='a'' id=\"b\">", '<p class = "x>y">'):
        lines = html_text.main_text(_page(f"{_paragraph('first')}{start}second part</p>{_paragraph('third')}")).split("\n")
        assert [line.split()[0] for line in lines] == ["first", "second", "third"], start


def test_an_article_ends_where_it_says_and_keeps_its_own_parts():
    parts = [f"<div class='related-work'>{_paragraph('earlier')}</div>", f"<section class='share-of-votes'>{_paragraph('votes')}</section>",
             "<div class=share><a href=x>Share</a> this</div>", "<div class=related><ul><li><a href=y>Another story</a></li></ul></div>"]
    text = html_text.main_text(_page(_paragraph("start") + "".join(parts), f"<div class=zone>{_paragraph('outside') * 9}</div>"))
    assert [line.split()[0] for line in text.split("\n")] == ["start", "earlier", "votes"]


def test_time_grows_with_the_page_only():
    for tags in ("<b>", "<div>", "<p><i>", "<b></i>"):
        began = time.process_time()
        assert html_text.main_text(_page(_paragraph("text") + tags * 100_000 + "end")).endswith("end")
        assert time.process_time() - began < 20, tags
