"""The HTML reader against a direct evaluation on generated element trees.

Trees use only tags without implied-close rules, so writing them out with
explicit end tags and reading them back must give the same tree.
"""

from hypothesis import given, settings
from hypothesis import strategies as st

from fightlake.functions import markup as m

TAGS = ["div", "span", "i", "b", "em"]
CLASSES = ["x", "y", "z"]


def tree_strategy():
    leaf_text = st.sampled_from(["", " ", "t", " u ", "&amp;"])
    node = st.deferred(
        lambda: st.tuples(
            st.sampled_from(TAGS),
            st.frozensets(st.sampled_from(CLASSES), max_size=2),
            st.lists(st.one_of(leaf_text, node), max_size=4),
        )
    )
    return st.lists(node, min_size=1, max_size=3)


def render(nodes):
    out = []
    for n in nodes:
        if isinstance(n, str):
            out.append(n)
            continue
        tag, classes, children = n
        cls = f' class="{" ".join(sorted(classes))}"' if classes else ""
        out.append(f"<{tag}{cls}>{render(children)}</{tag}>")
    return "".join(out)


def flatten(nodes):
    """Elements in document order with parent, 1-based element position, texts."""
    elems = []

    def walk(children, parent):
        pos = 0
        pending = None
        for c in children:
            if isinstance(c, str):
                if c == "":
                    continue
                text = c.replace("&amp;", "&")
                if parent is not None:
                    if pending is not None:
                        elems[parent]["texts"][-1] += text
                    else:
                        elems[parent]["texts"].append(text)
                pending = True
                continue
            pending = None
            pos += 1
            tag, classes, grand = c
            idx = len(elems)
            elems.append({"tag": tag, "classes": set(classes), "parent": parent, "nth": pos, "texts": []})
            walk(grand, idx)

    walk(nodes, None)
    return elems


def compound(e, step):
    tag, classes, nth = step
    return (tag is None or e["tag"] == tag) and classes <= e["classes"] and (nth is None or e["nth"] == nth)


def brute(elems, steps):
    def chain(i, k):
        comb, step = steps[k]
        if not compound(elems[i], step):
            return False
        if k == 0:
            return True
        p = elems[i]["parent"]
        if comb == ">":
            return p is not None and chain(p, k - 1)
        while p is not None:
            if chain(p, k - 1):
                return True
            p = elems[p]["parent"]
        return False

    return [i for i in range(len(elems)) if chain(i, len(steps) - 1)]


step_st = st.tuples(
    st.one_of(st.none(), st.sampled_from(TAGS)),
    st.frozensets(st.sampled_from(CLASSES), max_size=1),
    st.one_of(st.none(), st.integers(1, 3)),
)
selector_st = st.lists(st.tuples(st.sampled_from([" ", ">"]), step_st), min_size=1, max_size=3)


def to_text(steps):
    parts = []
    for k, (comb, (tag, classes, nth)) in enumerate(steps):
        s = (tag or "*") + "".join(f".{c}" for c in sorted(classes)) + (f":nth-child({nth})" if nth else "")
        parts.append(s if k == 0 else f"{comb} {s}" if comb == ">" else s)
    return " ".join(parts)


@settings(max_examples=300, deadline=None)
@given(tree_strategy(), selector_st)
def test_selection_matches_direct_evaluation(nodes, steps):
    html = render(nodes)
    elems = flatten(nodes)
    tree = m.parse(html)
    got = m.select(tree, m.compile_selector(to_text(steps)))
    want = brute(elems, steps)
    # Tree element i + 1 is generated element i (index 0 is the document).
    assert [i - 1 for i in got] == want
    assert [tree.texts[i] for i in got] == [elems[i]["texts"] for i in want]


# Made up for the test: plain markup, and forms that only the tolerant reader knows.
plain_st = st.sampled_from(
    ["<p>", "</p>", "<td>", "</td>", "<tr>", "</table>", "<table>", "<li class=\"x\">", "</li>", "<br>", "a &amp; b", " ", "x > y", "<!-- c -->"]
    + ["<!DOCTYPE html>", "<A HREF=\"u\" href=\"v\">", "</A>", "<title>t &lt;</title>", "<script>if (a<b && c) d('<p></p>')</script>", "&amp"]
)
odd_st = st.sampled_from(
    ["<", "<br/>", "<a href=u>", "<a href=\"u>v\">", "<a href=\"?a=1&amp;b\">", "</p >", "</>", "<!-- <p> -->", "<!-->", "<![x]>", "<title>", "<title><b></title>"]
    + ["<script>", "</script>", "</SCRIPT>", "<style><!-- </style>", "<script>a</SCRIPT>b</script>", "<p", "&"]
)


def contents(tree):
    return [getattr(tree, name) for name in ("tag", "parent", "nth", "attrs", "texts", "nodes", "first_node", "by_tag")]


@settings(max_examples=500, deadline=None)
@given(st.lists(plain_st, max_size=12), st.lists(st.one_of(plain_st, odd_st), max_size=12))
def test_plain_pages_are_read_at_once_and_as_the_tolerant_reader_reads_them(plain, mixed):
    assert m._Builder().read_plain("".join(plain))
    for html in ("".join(plain), "".join(mixed)):
        tolerant = m._Builder()
        tolerant.feed(html)
        tolerant.close()
        assert contents(m.parse(html)) == contents(tolerant.tree)
