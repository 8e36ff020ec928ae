"""Web archive, main text, exact search and language on small made-up rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from logflow.llm import exact_search, language_id, main_text, warc


def test_archive_gives_back_every_record(spark, tmp_path):
    long_, short = "<p>é</p>" * 300, "<p>x</p>"
    rows = [(1, "http://a/1", long_), (2, "http://a/2", long_), (3, None, long_), (4, "u", short), (5, "u", short), (6, "u", None), (7, "u", ""), (8, "u\r\nX: y", "z" * 200_000)]
    pages = spark.createDataFrame([(*row, "x") for row in rows], "page_id long, url string, html string, digest string")
    warc.write_archive(pages, str(tmp_path / "web"))
    found = {row.page_id: row for row in warc.read_records(spark, str(tmp_path / "web")).collect()}
    assert len(found) == len(rows)
    for page, _, html in rows:
        row, payload = found[page], (html or "").encode()
        assert bytes(row.payload) == payload
        head, _, body = bytes(row.record).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        revisit = page in (1, 2)
        assert row.refers_to == (3 if revisit else None)
        assert fields["WARC-Type"] == ("revisit" if revisit else "response")
        assert fields["WARC-Payload-Digest"] == "sha1:" + hashlib.sha1(payload).hexdigest().upper()
        assert body == (b"" if revisit else payload) + b"\r\n\r\n" and int(fields["Content-Length"]) == len(body) - 4
        if revisit:
            assert fields["WARC-Refers-To"] in bytes(found[3].record).decode()
    assert spark.read.parquet(str(tmp_path / "web/payloads")).count() == 4
    warc.write_archive(pages.limit(0), str(tmp_path / "none"))
    assert warc.read_records(spark, str(tmp_path / "none")).count() == 0


ARTICLE = "<h1>A title, of sorts</h1><p>First <b>bold</b>\n text&nbsp;&amp; more.<p>Second one.<br>Same block.</p><ul><li>Point</li></ul>"
MAIN = "A title, of sorts\nFirst bold text & more.\nSecond one. Same block.\nPoint"
LONG = "<p>" + "Words of a longer paragraph, with commas, and so on. " * 8 + "</p>"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("<html><nav><a href='/'>Home</a></nav></html>", ""),
        (f"<body><nav><ul><li><a>Menu, menu, menu</a></ul></nav><article>{ARTICLE}</article><footer>Foot</footer>", MAIN),
        (f"<header><h2>Site</h2></header><main>{ARTICLE}<aside>More</aside><form><p>Name</p></form></main><div class='sidebar'>{LONG}</div>", MAIN),
        (f"<article>{ARTICLE}<section id='comments'>{LONG * 3}</section><script>var a='</p>'</script><style>p{{}}</style><!-- no --></article>", MAIN),
        (f"<div class='ad'>{LONG}</div><div class='cookie-notice'>{LONG}</div><article>{ARTICLE}", MAIN),
        ("<article><p>Cut off in the mid", "Cut off in the mid"),
        (f"<div><div>{LONG}</div><div><a>Link, link</a></div></div>", " ".join(LONG[3:-4].split())),
        ("plain text only", "plain text only"),
        ("<div>" * 3000 + "deep" + "</div>" * 3000, "deep"),
    ],
)
def test_main_text(html, text):
    assert main_text.main_text(html or "") == text


PLAIN = " ".join(LONG[3:-4].split())


@pytest.mark.parametrize("count", [1, 30])
@pytest.mark.parametrize(("before", "after"), [("<article>", "</article>"), ("<main><div>", "</div></main>"), ("<div>", "</div>"), ("<main>", "</main>")])
def test_main_text_keeps_headline_and_lead(before, after, count):
    page = f"{before}<h1>Title</h1><p>Short lead.</p><div class='content'>{LONG * count}</div><p>The end.</p>{after}<div><a>Link, link</a></div>"
    assert main_text.main_text(page) == "\n".join(["Title", "Short lead.", *[PLAIN] * count, "The end."])


def test_main_text_keeps_paragraphs_beside_a_long_list():
    points = "".join(f"<li>Point {k}, with some words, and more of them</li>" for k in range(60))
    lines = main_text.main_text(f"<article><h1>Title</h1>{LONG}<ul>{points}</ul><p>The end.</p></article>").split("\n")
    assert lines[:2] == ["Title", PLAIN] and lines[-1] == "The end." and len(lines) == 63


BODY = f"<h1>Title</h1>{LONG}<p>More, of the same.</p>"
SIDE = "<div class='sidebar'><p>Other pages, of no interest here, with some text.</p></div>"


@pytest.mark.parametrize(
    "page",
    [
        f"<html><head><title>t</title><body><article>{BODY}</article></body></html>",
        f"<html><head><title>t</title><article>{BODY}</article></html>",
        f"<body><div class='content-sidebar-wrap'><article>{BODY}</article>{SIDE}</div></body>",
        f"<body><div class='page has-sidebar'><div>{BODY}</div>{SIDE}</div></body>",
        f"<body><form action='/'><div>{BODY}</div><input name='q'></form></body>",
        f"<body><form action='/'><article>{BODY}</article></form>{SIDE}</body>",
        f"<body><div>{BODY}</div>{SIDE}</body>",
        f"<body><article>{BODY}</article><div class='comments'>{LONG * 9}</div></body>",
    ],
)
def test_main_text_of_common_layouts(page):
    assert main_text.main_text(page) == main_text.main_text(f"<article>{BODY}</article>") != ""


def test_main_text_keeps_sections_named_after_their_subject():
    sections = f"<h2 id='related-work'>Related work</h2>{LONG}<section id='discussion'><h2>Discussion</h2>{LONG}</section>"
    lines = main_text.main_text(f"<article><h1>Title</h1>{sections}<div id='comments'>{LONG}</div></article>").split("\n")
    assert lines[:2] == ["Title", "Related work"] and "Discussion" in lines and len(lines) == 5


def test_main_text_of_a_table(spark):
    pages = spark.createDataFrame([(1, None, f"<article>{ARTICLE}</article>", 5), (1, "u", None, 5)], "page_id long, url string, html string, text long")
    rows = main_text.extract_main_text(pages).collect()
    assert {(row.url, row.text, row.n_chars) for row in rows} == {(None, MAIN, len(MAIN)), ("u", "", 0)}
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("spread", [0.0, 1.5])
def test_search_equals_brute_force(spark, spread):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(900, 12)) * np.exp(spread * rng.normal(size=(900, 1)))).astype(np.float32)
    vectors[100:140] = vectors[100]
    rows = [(at, vector.tolist()) for at, vector in enumerate(vectors)]
    odd = [(2000, None), (2020, []), (2040, [float("nan")] * 12), (2060, [float("inf")] + [0.0] * 11), (2080, [None] * 12)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(4)
    whole = exact_search.whole_numbers(table)
    found = exact_search.top_products(whole, whole.filter("id % 20 = 0"), k=20, lanes=3, block=20).collect()
    numbers = np.floor(64 * vectors.astype(np.float64)).astype(np.int64)
    want = set()
    for query in range(0, 900, 20):
        scores = numbers @ numbers[query]
        order = [at for at in np.lexsort((np.arange(900), -scores)) if at != query][:20]
        want |= {(query, rank, int(at), int(scores[at])) for rank, at in enumerate(order, 1)}
    assert {tuple(row) for row in found} == want and len(found) == len(want)


def test_search_of_few_and_no_vectors(spark):
    few = exact_search.whole_numbers(spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0]), (1, [0.5]), (2, [-1.0, 0.0])], "vec_id long, embedding array<float>"))
    found = exact_search.top_products(few, few.filter("id = 0"), k=5).collect()
    assert [tuple(row) for row in found] == [(0, 1, 1, 64 * 32), (0, 2, 2, -64 * 64)]
    assert exact_search.top_products(few.limit(0), few.limit(0)).count() == 0


def made_up_language(rng: random.Random, parts: list[str], count: int) -> str:
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(count))


LANGUAGES = {"xa": ["ba", "do", "ki", "lu"], "xb": ["sch", "ung", "er", "ich"], "xc": ["ло", "ми", "на", "ст"]}


def test_languages_and_spans(spark):
    rng = random.Random(8)
    rows = [(at, made_up_language(rng, LANGUAGES[lang], rng.randint(3, 80)), lang) for at in range(300) for lang in LANGUAGES]
    model = language_id.fit(spark.createDataFrame([*rows, (1, None, "xa"), (2, "ba", None)], "doc_id long, text string, lang string"))
    assert model.languages == ["xa", "xb", "xc"]
    tests = [(k, made_up_language(rng, LANGUAGES[lang], 30), lang, 1.5) for k, lang in enumerate(list(LANGUAGES) * 20)]
    tests += [(100, None, "und", 1.5), (101, "", "und", 1.5), (102, "12 !? €", "und", 1.5), (103, made_up_language(rng, LANGUAGES["xb"], 100_000), "xb", 1.5)]
    found = language_id.identify(spark.createDataFrame(tests, "doc_id long, text string, want string, score double"), model).collect()
    assert len(found) == len(tests)
    assert all(row.lang_pred == row.want and 0 <= row.score <= 1 for row in found)
    one, two = made_up_language(rng, LANGUAGES["xa"], 40), made_up_language(rng, LANGUAGES["xb"], 40)
    spans = language_id.spans_of(f"{one} {two}", model)
    assert [lang for _, _, lang in spans] == ["xa", "xb"]
    assert abs(spans[0][1] - len(one)) < 12


def test_changes_inside_a_run_of_letters_are_seen(spark):
    """Made-up languages without spaces, one after the other in a single run."""
    rng = random.Random(6)
    rows = [(made_up_language(rng, LANGUAGES[lang], 200).replace(" ", ""), lang) for _ in range(50) for lang in LANGUAGES]
    model = language_id.fit(spark.createDataFrame(rows, "text string, lang string"))
    one, two, three = (made_up_language(rng, LANGUAGES[lang], count).replace(" ", "") for lang, count in (("xa", 100), ("xb", 300), ("xc", 50)))
    spans = language_id.spans_of(one + two + three, model)
    assert [lang for _, _, lang in spans] == ["xa", "xb", "xc"] and spans[2][0] == len(one + two)
    found = language_id.identify(spark.createDataFrame([(one + two + three,)], "text string"), model).first()
    assert (found.lang_pred, found.n_spans) == ("xb", 3)


def test_language_accuracy_on_held_out_documents(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "utf-8")) % 4 == 2
    model = language_id.fit(documents.filter(~held_out))
    found = language_id.identify(documents.filter(held_out), model)
    right, total = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 200 and right > 0.95


def test_language_without_labels(spark):
    docs = spark.createDataFrame([(1, "words", None)], "doc_id long, text string, lang string")
    assert language_id.identify(docs, language_id.fit(docs)).first().lang_pred == "und"
    assert language_id.identify(docs.limit(0), language_id.fit(docs)).count() == 0


def test_a_rare_language_is_learned_from_a_small_sample(spark):
    texts = [(f"the house and the river {at}", "en") for at in range(3000)] + [("das haus und der fluss", "de"), ("die straße und das wetter", "de")]
    assert language_id.fit(spark.createDataFrame(texts, "text string, lang string"), rows=20).languages == ["de", "en"]


def test_language_is_learned_from_every_labelled_text(spark):
    # Made-up words: each of the last six texts alone shows that its word belongs to the second language.
    labelled = spark.range(100_000).selectExpr("'mo ' || id as text", "if(id % 2 = 0, 'xa', 'xb') as lang")
    words = ["kikiki", "zuzuzu", "pepepe", "hahaha", "wywywy", "rororo"]
    model = language_id.fit(labelled.union(spark.createDataFrame([(f"{word} " * 50, "xb") for word in words], "text string, lang string")))
    asked = spark.createDataFrame([(word,) for word in words], "text string")
    assert {row.lang_pred for row in language_id.identify(asked, model).collect()} == {"xb"}
