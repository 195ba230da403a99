import time

from kassa.llm.html_text import extract_text, page_text


def test_blocks_lists_and_inline_text():
    page = "<title>no</title><h1>Head</h1><p>a <b>b</b>\n c<p>d<ul><li>x<li>y<ol start=3><li>in<li>out</ol></ul>tail&amp;end"
    assert page_text(page) == "Head\n\na b c\n\nd\n\n- x\n- y\n3. in\n4. out\ntail&end".replace("d\n\n- x", "d\n\n- x")


def test_tables_are_aligned_and_rows_end_by_themselves():
    page = "<table><tr><th>name<th>n<tr><td>long name<td>1<tr><td>two<br>lines<td>22</table>"
    assert page_text(page) == "name       n\nlong name  1\ntwo        22\nlines"


def test_what_is_hidden_stays_hidden():
    page = "<style>p{}</style><script>var t='</p>';</script><p hidden>a</p><div style='color:red; DISPLAY : none'>b<p>c</div><!-- d -->e"
    assert page_text(page) == "e"


def test_white_space_is_kept_in_pre_only():
    assert page_text("a   b<pre>  x\n    y</pre>") == "a b\n\n  x\n    y"


def test_a_head_ends_at_the_first_content():
    assert page_text("<head><title>x</title><p>text") == "text"
    assert page_text("<head><title>x</title><meta name=a>\n loose <b>text</b>") == "loose text"


def test_loose_text_in_a_table_stands_before_it():
    assert page_text("<p>a</p><table>one<tr>two <td>cell</td></tr></table>b") == "a\n\nonetwo\n\ncell\n\nb"


def test_cells_that_cover_columns_or_rows_keep_the_others_aligned():
    page = "<table><tr><td colspan=2>both<td>c<tr><td>long one<td>b<td>d<tr><td colspan=1000>all</table>"
    assert page_text(page) == "both         c\nlong one  b  d\nall"
    page = "<table><tr><td rowspan=2>side<td>a<tr><td>b<tr><td>x<td>y</table>"
    assert page_text(page) == "side  a\n      b\nx     y"
    wide = "<table><tr><td colspan=2>wider than both<td>c<tr><td>a<td>b<td>d</table>"
    assert page_text(wide) == "wider than both  c\na  b             d"


def test_end_tags_in_a_cell_end_nothing_outside():
    assert page_text("<div>a<table><tr><td>x</div>y</td><td>z</td></tr></table>b</div>c") == "a\n\nxy  z\n\nb\nc"


def test_time_does_not_grow_with_the_square_of_the_depth():
    start = time.process_time()
    assert page_text("<p><table><td>" + "<div>" * 100_000 + "deep") == "deep"
    assert page_text("<ul><li>" * 50_000 + "deep").endswith("deep")
    assert page_text("<table><tr><td>" * 5_000 + "deep") == "deep"
    assert page_text(f"<ol start={'9' * 5000}><li colspan={'9' * 5000}>a") == "1. a"
    assert time.process_time() - start < 20


def test_odd_pages(spark):
    pages = [None, "", "no tags", "<p", "</p></table>x", "<b>" * 20_000 + "deep", "<table></table>", "a" * 200_000, "<td>loose"]
    table = spark.createDataFrame(list(enumerate(pages)), "page_id int, html string")
    texts = {r["page_id"]: r["text"] for r in extract_text(table).collect()}
    assert [texts[i] for i in (0, 1, 2, 4, 5, 6, 8)] == ["", "", "no tags", "x", "deep", "", "loose"]
    assert len(texts[7]) == 200_000
    assert extract_text(table.limit(0)).count() == 0
