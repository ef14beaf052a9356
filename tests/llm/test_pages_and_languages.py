"""HTML rendering and language identification."""

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import language
from ledgerline.llm.html_text import extract_text, render


def test_left_out_tags_lists_and_tables():
    page = """<title>No</title><p>One <b>two</b>three<p>Four<br>five<ul><li>a<li>b<ol start=3><li>x<li>y</ol><li>c</ul>
    <table><tr><th>Name<th>Qty<tr><td>Apples &amp; pears<td>3</table>end"""
    assert render(page) == ("One twothree\n\nFour\nfive\n\n- a\n- b\n  3. x\n  4. y\n- c\n\n"
                            "Name            Qty\nApples & pears  3\n\nend")


def test_hidden_and_broken_markup():
    assert render("<div hidden>no<div>no</div></div>yes<p style='display: none'>no</p><script>if (a<b) '</p>'</script>") == "yes"
    assert render("1 < 2 <!-- open <p>no") == "1 < 2"
    assert render("</p></table>a<td>b<li>c") == "ab\n- c"  # a cell outside of a table is no element
    assert render("<pre> a\n  b</pre>") == " a\n  b"
    assert render("<div>" * 20_000 + "deep") == "deep"


def test_only_attributes_hide_not_words_in_their_values():
    assert render('<p title="a hidden gem">text <b data-style="display:none">more</b></p>') == "text more"
    assert render("""<p title='style="display:none"'>seen<ol title="start=7"><li>one</ol>""") == "seen\n\n1. one"
    assert render("<p class=x HIDDEN>no</p><p hidden=''>no</p><p style=display:none>no</p><p style='color: red; visibility:hidden'>no</p>yes") == "yes"


def test_quotes_open_a_value_only_after_an_equals_sign():
    assert render("<p data-x=it's>text one</p><p>text two</p><p>don't</p><p>last</p>") == "text one\n\ntext two\n\ndon't\n\nlast"
    assert render('<a href="x"">link</a> <b title="a > b">bold</b> <i class = \'q>\'>it</i>') == "link bold it"
    assert render("a < b <!-- never closed > <p>gone") == "a < b"


def test_cells_keep_their_lines_and_spans():
    assert render("<table><tr><td><p>one</p><p>two</p><td><ul><li>a<li>b</ul><tr><td>x<td>y</table>") == "one  - a\n     - b\ntwo\nx    y"
    spans = "<table><tr><th colspan=2>Both<th>C<tr><td rowspan=2>tall<td>1<td>2<tr><td>3<td>4</table>"
    assert render(spans) == "Both     C\ntall  1  2\n      3  4"


def test_odd_pages_take_time_and_space_in_proportion():
    deep = render("<div>" * 100_000 + "deep" + "<ul><li>x" * 2000)
    assert deep.startswith("deep") and len(deep) < 200_000
    long_cell = "<table>" + "<tr><td>a<td>b" * 1000 + f"<tr><td>{'word ' * 8000}<td>c</table>"
    assert len(render(long_cell)) < 2 * len(long_cell)
    assert render("<a " * 20_000).startswith("<a")


def test_a_head_ends_where_the_body_begins():
    assert render("<head><title>T</title><p>Hello") == "Hello"
    assert render("<html><head>\n<meta charset=utf-8><style>p {}</style>\n<script>1</script> Hello <b>you</b>") == "Hello you"
    assert render("<head><title>T</title><link rel=x></head><body>Hello") == "Hello"


def test_null_and_empty_pages_and_clashing_columns(spark):
    pages = spark.createDataFrame([(1, None, "t"), (2, "", "t"), (3, "<p>x", "t")], "page_id int, html string, text_ string")
    assert {r.page_id: r.text for r in extract_text(pages).collect()} == {1: None, 2: "", 3: "x"}


def test_languages_of_held_out_documents(spark, sf01):
    found = language.document_languages(spark, sf01).join(spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang"), "doc_id")
    share = found.where("held_out AND lang IS NOT NULL").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert share > 0.95


def test_texts_without_letters_or_training(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "12 !?", None), (3, "the house", "en"), (4, "ÄÖ", None)], "doc_id int, text string, lang string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.predict(docs, language.fit(docs), ["doc_id"]).collect()}
    assert found[1] == found[2] == ("und", 0.0) and found[3][0] == found[4][0] == "en"
    empty = language.predict(docs, language.fit(docs.where("false")), ["doc_id"])
    assert {r.lang_pred for r in empty.collect()} == {"und"}


def test_rare_languages_are_learned_beside_thousands_of_copies(spark):
    english = spark.range(300).selectExpr("concat('the house with number ', id, ' stands over there') AS text")
    copied = english.orderBy(F.xxhash64("text")).limit(1).crossJoin(spark.range(3_000)).select("text")
    french = spark.createDataFrame([("où est la bibliothèque de la ville",)], "text string")
    training = english.union(copied).withColumn("lang", F.lit("en")).union(french.withColumn("lang", F.lit("fr")))
    model = language.fit(training)
    assert sorted(set(model.languages)) == ["en", "fr"]
    asked = spark.createDataFrame([(1, "la ville est là"), (2, "the house over there")], "doc_id int, text string")
    assert {r.doc_id: r.lang_pred for r in language.predict(asked, model, ["doc_id"]).collect()} == {1: "fr", 2: "en"}
    assert np.isclose(model.idf.max(), np.log(1 + 3_301) + 0.1)  # a trigram in none of all the rows
