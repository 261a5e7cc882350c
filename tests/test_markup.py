"""The HTML reader on small pages: selectors, text nodes and repairs."""

import pyarrow as pa
import pytest

from fightlake.functions import markup as m
from fightlake.operators.extract import PAGE_SPECS

from . import pages


def extract(html, specs=PAGE_SPECS):
    fn = m.batch_extractor(specs, ["k"], "html")
    batch = pa.RecordBatch.from_pydict({"k": ["x"], "html": [html]})
    out = next(fn(iter([batch])))
    return {n: out.column(i).to_pylist()[0] for i, n in enumerate(out.schema.names)}


def test_listing_anchor_classes_are_whole_tokens_in_any_order():
    got = extract(pages.LISTING)
    assert got["event_hrefs"] == [
        "http://stats.example.com/event/1",
        "/event/2",
        "http://stats.example.com/event/1",
    ]


def test_event_page_keeps_blank_nodes():
    got = extract(pages.EVENT)
    assert got["fight_hrefs"] == ["/fight/1"]
    assert got["date_nodes"][1] == "\n    March 02, 2024\n  "
    assert got["location_nodes"][1] == "\n    Lyon, France\n  "
    assert got["date_nodes"][0].strip() == ""


def test_fight_page_fields():
    got = extract(pages.FIGHT)
    assert got["win_loss"] == [" W ", " L "]
    assert got["name"] == ["Ana Alder ", "Bo Birch "]
    assert got["stage_name"] == [' "The Axe" ', " "]
    assert got["method"] == [" KO/TKO "]
    assert got["round"][1] == " 2 "
    assert got["referee"] == [" Cy Cedar "]
    assert got["details"][1] == " Punch to Head "
    assert got["kd"] == [" 1 ", " 0 "]
    assert got["sig_str"] == [" 30 of 55 ", " 12 of 40 "]
    assert got["total_str"] == [" 41 of 70 ", " 20 of 49 "]


@pytest.mark.parametrize(
    "name, field, expect",
    [
        ("no_referee_span", "referee", []),
        ("no_method_value", "method", []),
        ("empty_second_title", "stage_name", [' "The Axe" ']),
        ("break_in_first_title", "stage_name", [' "The', 'Axe" ', " "]),
        ("no_blank_before_round", "round", [" 2 "]),
        ("no_totals_section", "kd", []),
        ("no_tbody", "kd", []),
    ],
)
def test_mutations(name, field, expect):
    assert extract(pages.mutate(name))[field] == expect


def test_unclosed_elements_end_like_a_browser():
    html = "<ul><li class='x'>a<li class='x'>b</ul><p>one<p>two<table><tr><td><p>c<td><p>d</table>"
    t = m.parse(html)
    lis = m.select(t, m.compile_selector("li.x"))
    assert [t.parent[i] for i in lis] == [1, 1]
    assert m.texts_of(t, m.select(t, m.compile_selector("td:nth-child(2) p"))) == ["d"]
    assert m.texts_of(t, m.select(t, m.compile_selector("p"))) == ["one", "two", "c", "d"]


def test_stray_end_tags_comments_entities_and_scripts():
    html = "<div></span>a<!-- c -->b &amp; c<script>var s = '</p>';</script><a href='x&amp;y'>z</a></div>"
    t = m.parse(html)
    div = m.select(t, m.compile_selector("div"))
    assert m.texts_of(t, div) == ["a", "b & c"]
    assert m.attrs_of(t, m.select(t, m.compile_selector("div > a")), "href") == ["x&y"]


def test_void_elements_hold_no_children_and_empty_href_counts():
    html = "<p><img src=x><a href>e</a><br><a>no</a><a href=''>f</a></p>"
    t = m.parse(html)
    assert m.attrs_of(t, m.select(t, m.compile_selector("p > a")), "href") == ["", ""]
    assert [t.nth[i] for i in m.select(t, m.compile_selector("p > a"))] == [2, 4, 5]


def test_scoped_selector_includes_the_scope_itself():
    html = "<div class='s'><p>x</p></div><div class='s'><p>y</p></div><p>z</p>"
    t = m.parse(html)
    scopes = m.select(t, m.compile_selector("div.s"))
    assert m.texts_of(t, m.select(t, m.compile_selector("p"), scopes)) == ["x", "y"]
    assert m.select(t, m.compile_selector("div"), scopes) == scopes


def test_unsupported_selector_is_rejected():
    with pytest.raises(ValueError):
        m.compile_selector("a[href]")


@pytest.mark.parametrize(
    "html, selector, want",
    [
        ("<a>1</a><![foo[ x ]]><a>2</a>", "a", ["1", "2"]),
        ("<p>March </b>02</p>", "p", ["March 02"]),
        ("<body><table><tbody><tr><td>x</tr></tbody></table><a>after</a></body>", "body > a", ["after"]),
        ("<p>one<li>two</li>", "p", ["one"]),
        ("<div><p>one<center>two</center></div>", "div > center", ["two"]),
        ("<ul><li>a<section><li>b</li></section>c</li></ul>", "ul > li", ["a", "c"]),
    ],
)
def test_broken_markup_is_read_as_a_browser_does(html, selector, want):
    tree = m.parse(html)
    assert m.texts_of(tree, m.select(tree, m.compile_selector(selector))) == want


def test_a_large_batch_is_parsed_in_slices():
    pages = pa.record_batch({"page": list(range(5000)), "html": [f"<p>{i}{' ' * 1000}</p>" for i in range(5000)]})
    got = list(m.batch_extractor([("texts", None, "p", "text")], ["page"], "html")([pages]))
    assert len(got) > 1 and max(b.num_rows for b in got) <= 1100
    assert [(p, t[0].strip()) for b in got for p, t in zip(b["page"].to_pylist(), b["texts"].to_pylist())] == [(i, str(i)) for i in range(5000)]


def test_start_tags_read_before_are_read_alike_again():
    # The second page ends a quoted value only after the first '>'.
    first, second = "<p class=a><a href=\"x\">1</a><a href=\"x>\">2</a>", "<a href=\"x\">3</a><a href=\"x>y\">4</a><script src=\"s\"><a href=\"no\"></script>"
    specs = [("hrefs", None, "a", "@href"), ("texts", None, "a", "text")]
    want = [{"hrefs": ["x", "x>"], "texts": ["1", "2"]}, {"hrefs": ["x", "x>y"], "texts": ["3", "4"]}]
    for _ in range(2):
        assert [{n: extract(html, specs)[n] for n in ("hrefs", "texts")} for html in (first, second)] == want
