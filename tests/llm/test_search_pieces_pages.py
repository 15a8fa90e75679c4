"""Top-k search, piece encoding and page text against brute force, the reference library and known pages."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from retention.llm.page_text import PageLines, extract_main_text, main_lines, shared_lines
from retention.llm.sentence_pieces import PieceTransducer, decode_tokens, encode_texts
from retention.llm.top_matches import SortedLists, top_matches


def test_top_matches_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [(k, [float(x) for x in rng.normal(0, 0.2, 6).round(2)]) for k in range(700)]
    vectors += [(900, None), (901, [1.0, None] + [0.0] * 4), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, []), (None, [9.0] * 6)]
    vectors += [(1000 + k, vectors[k][1]) for k in range(40)] + [(905, [0.0] * 6)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = top_matches(table, table.where("vec_id % 5 = 0"), block_rows=150, block_queries=40)
    whole = {k: np.floor(np.array(v) * 256).astype(int) for k, v in vectors if k is not None and v and k not in (901, 902, 903)}
    expected = []
    for query in (k for k in whole if k % 5 == 0):
        ranked = sorted((-int(whole[query] @ vector), k) for k, vector in whole.items() if k != query)
        expected += [(query, rank, k, -score) for rank, (score, k) in enumerate(ranked[:5], 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    twice = table.union(table.where("vec_id % 3 = 0"))
    assert sorted(map(tuple, top_matches(twice, twice.where("vec_id % 5 = 0")).collect())) == sorted(expected)
    assert top_matches(table.limit(3), table.where("vec_id = 1")).count() == 2
    assert top_matches(table.limit(0), table).count() == 0


def test_search_stops_before_the_lists_end():
    vectors = np.zeros((5000, 3), np.int64)
    vectors[:, 0] = np.arange(5000)
    lists = SortedLists(np.arange(5000), vectors)

    class Counted(np.ndarray):
        rows = 0

        def __getitem__(self, key):
            result = np.asarray(super().__getitem__(key))
            if isinstance(key, np.ndarray):
                Counted.rows += len(result)
            return result

    lists.vectors = vectors.view(Counted)
    rows, scores = lists.best(-1, np.array([2, 0, 0]), 5)
    assert rows.tolist() == [4999, 4998, 4997, 4996, 4995] and scores[0] == 9998
    assert 0 < Counted.rows < 500


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_pieces_equal_the_library_and_round_trip(spark, model):
    rng = random.Random(6)
    texts = ["", " ", "a", "  a  b   ", "\n\n x\ty", "日本語 テキスト", "🙂 ok", "a" * 3000, "def f(x):\n    return x", "<0x0A> </s> <s>", "a \n b\n\nc"]
    texts += ["".join(rng.choice("abcdeil tnors  .,é\n01") for _ in range(rng.randrange(200))) for _ in range(300)]
    docs = spark.createDataFrame([(k, text, "kept") for k, text in enumerate([*texts, None])], "row int, text string, tokens string")
    encoded = encode_texts(docs, model)
    assert encoded.columns == ["row", "text", "tokens"]
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for row in decode_tokens(encoded, model).collect():
        assert row.tokens == (None if row.text is None else library.encode(row.text))
        assert row.decoded == row.text


def test_weighted_paths_take_the_cheapest_pieces(model):
    transducer = PieceTransducer(model)
    transducer.merges, transducer.ids = False, {"▁": 0, "a": 1, "b": 2, "ab": 3, "▁a": 4}
    transducer.starts = dict.fromkeys(transducer.ids, True)
    transducer.weights, transducer.fallback = [1.0, 1.0, 5.0, 2.0, 1.5], 50.0
    assert transducer._weighted_path("▁ab") == ["▁", "ab"]
    assert transducer._weighted_path("▁aé") == ["▁a", "é"]


PAGE = """<html><head><title>t</title><style>p{{}}</style><script>var t="</p>";</script></head><body><nav><a>menu</a></nav>
<div class="ad">buy</div>{body}<div id="comments-2"><p>first!</p></div><form>mail<input></form><footer>&copy; x</footer></body></html>"""


def test_main_text_of_pages(spark):
    # Made-up pages: two with an article, three without one that share a template, an empty one and copies.
    article = "<article><h1>A &amp; B</h1><aside>see also</aside><p>One\n <b>two</b><br>three<p>same line</article>"
    loose = "<div>Site of the day</div><p>Text number {0} is here to be read.</p><p>More about {0}, at some length.</p><div>All rights kept</div>"
    pages = [("http://a/x/1", PAGE.format(body=article)), ("http://a/x/2", PAGE.format(body=article)), ("http://b/1", None), (None, "")]
    pages += [(f"https://c/p/{k}", PAGE.format(body=loose.format(word))) for k, word in enumerate(["seven", "nine", "forty"])]
    pages += [("http://d/1", PAGE.format(body="<p>copy</p>")), ("http://d/1", PAGE.format(body="<p>copy</p>")), ("http://e/", "plain <text")]
    table = spark.createDataFrame([(k, url, html, "x") for k, (url, html) in enumerate(pages)], "page_id int, url string, html string, path string")
    found = extract_main_text(table)
    assert found.columns == ["page_id", "url", "path", "text"]
    texts = {row.page_id: row.text for row in found.collect()}
    assert texts[0] == texts[1] == "A & B\nOne two three\nsame line"
    assert texts[2] == texts[3] == ""
    assert texts[5] == "Text number nine is here to be read.\nMore about nine, at some length."
    assert texts[7] == texts[8] == "copy"
    assert extract_main_text(table.limit(0)).count() == 0


def test_text_beside_an_article_stays_unless_neighbours_share_it():
    # Made-up pages: a short teaser in an article, the main text in a div, and template lines around both.
    page = [("Site of the day", 0), ("Teaser", 1), ("The long main text of this page", 0), ("All rights kept", 0)]
    other = ["Site of the day", "Another teaser", "Quite different words on that page", "All rights kept"]
    assert main_lines(page, [other], 0.7) == ["Teaser", "The long main text of this page"]
    assert main_lines(page, [[text for text, _ in page]], 0.7) == [text for text, _ in page]
    # The template outweighs the article, which still differs: no copy.
    assert main_lines([("template " * 50, 0), ("Own words", 1)], [["template " * 50, "Others"]], 0.7) == ["Own words"]


def test_pages_of_a_large_host_meet_their_nearest_urls(spark):
    # Made-up pages: sections of three pages with a template each, on one host that is cut into many runs.
    html = "<p>Section {0} of the site</p><p>Page {1} has words of its own, unlike all others.</p>"
    rows = [(k, f"http://a/{k // 3:03}/{k % 3}", html.format(k // 3, k)) for k in range(120)]
    # Without a URL, pages are sorted by how they begin.
    rows += [(k, None, html.format(k // 3, k)) for k in range(120, 150)]
    table = spark.createDataFrame(rows, "page_id int, url string, html string").repartition(5)
    found = {row.page_id: row.text for row in extract_main_text(table, run_pages=4).collect()}
    assert found == {k: f"Page {k} has words of its own, unlike all others." for k in range(150)}


def test_furniture_inside_articles():
    # Made-up markup: names that tell a subject, real furniture, and end tags left out.
    kept = '<section id="related-work">a</section><h2 id="share-prices">b</h2><h2 id="share">c</h2><div class="social-policy">d</div>'
    gone = '<div class="big share">x</div><div id="comments-2"><p>x</div>'
    loose = '<p class="notice">x<p>e<ul><li class="ad">x<ul><li>x</ul><li>f</ul><p class="notice">x<h3>g</h3>'
    lines = PageLines.of(f"<article>{kept}{gone}{loose}</article>")
    assert lines == [(letter, 1) for letter in "abcdefg"]


def test_longest_common_lines():
    assert shared_lines(list("xaybzc"), list("abqc")) == {1, 3, 5}
    assert len(shared_lines(list("abcab"), list("cabcb"))) == 4
    assert shared_lines(["a"], []) == set()
