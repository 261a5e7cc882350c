"""Small HTML reader used inside Arrow tasks.

It builds an element tree with the standard library's tokenizer and matches
the CSS selector forms the statistics site needs: tag names, `.class`
(whole class tokens), `:nth-child(n)` (1-based, counting element siblings of
any tag), and the descendant and `>` combinators. A selector may be scoped to
the elements matched by another one, as `scope.css(selector)` is in a
scraper: matches are searched inside each scope element (itself included)
and concatenated in scope order.

The tree is read as written: no implied `tbody`, `html` or `body`; void
elements never hold children; an unclosed `p`, `li`, `td`, `th`, `tr`, `dd`
or `dt` ends where a browser would end it; stray end tags are ignored; a
comment splits a text node but is not an element. Text nodes keep their
white space exactly, blank ones included, with character references decoded.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from html import unescape
from html.parser import HTMLParser

VOID = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Start tags that end an open <p>.
CLOSES_P = frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li listing main "
    "menu nav ol p pre section summary table ul".split()
)
# Elements that bound the search for an open element to close.
SCOPE = frozenset("applet caption html table td th marquee object template button".split())
SPECIAL = SCOPE | frozenset(
    "address article aside blockquote body center dd details dir div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup "
    "li main menu nav ol p pre section summary tbody tfoot thead tr ul".split()
)
# A new list item ends the open one unless one of these is open inside it.
ITEM_BOUNDS = SPECIAL - {"address", "div", "p"}
# End tags of table parts also end what is open in the cells below them.
TABLE_PARTS = frozenset("table tbody td tfoot th thead tr".split())
_CLASS_SPLIT = re.compile(r"[ \t\n\x0c\r]+")
# A start tag that ends at its first '>', whatever follows.
_PLAIN_TAG = re.compile(r'<[a-zA-Z][a-zA-Z0-9]*(?: +[a-zA-Z][a-zA-Z-]*="[^"<>]*")* *>')
# Plain start tags read before, as (tag, attributes); pages of a site share most of them.
_READ_TAGS = {}
MAX_READ_TAGS = 10_000
_ANY_TAG = re.compile(r"(<[a-zA-Z/!][^<>]*>)")
_ATTRIBUTE = re.compile(r'([a-zA-Z-]+)="([^"]*)"')
_END_TAG = re.compile(r"</([a-zA-Z][a-zA-Z0-9]*)>")
_COMMENT = re.compile(r"<!--[^<>]*-->|<!doctype[^<>]*>", re.IGNORECASE)
# Elements whose text is not read as markup.
SCRIPTS = frozenset(("script", "style"))
RAW_TEXT = SCRIPTS | frozenset("iframe noembed noframes noscript plaintext textarea title xmp".split())
# Start tags that may end open elements.
CLOSING = CLOSES_P | frozenset("li dd dt td th tr tbody thead tfoot".split())


class Tree:
    """Elements in document order; index 0 is the document itself."""

    __slots__ = ("tag", "parent", "nth", "end", "attrs", "texts", "nodes", "first_node", "_classes", "by_tag")

    def __init__(self):
        self.tag = ["#document"]
        self.parent = [-1]
        self.nth = [0]
        self.end = [0]
        self.attrs = [{}]
        self.texts = [[]]
        # Text nodes in document order as (element, place in its texts), and
        # for each element the number of text nodes before it.
        self.nodes = []
        self.first_node = [0]
        self._classes = [frozenset()]
        self.by_tag = {}

    def classes(self, i):
        c = self._classes[i]
        if c is None:
            raw = self.attrs[i].get("class") or ""
            c = frozenset(t for t in _CLASS_SPLIT.split(raw) if t)
            self._classes[i] = c
        return c


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tree = Tree()
        self.stack = [0]
        self.child_count = [0]
        self.text_open = False
        # Places in the stack of the open elements of each tag.
        self.open = defaultdict(list)

    def _open(self, tag, attrs):
        t = self.tree
        parent = self.stack[-1]
        i = len(t.tag)
        t.tag.append(tag)
        t.parent.append(parent)
        self.child_count[parent] += 1
        t.nth.append(self.child_count[parent])
        self.child_count.append(0)
        t.end.append(i + 1)
        t.attrs.append(attrs)
        t.texts.append([])
        t.first_node.append(len(t.nodes))
        t._classes.append(None)
        t.by_tag.setdefault(tag, []).append(i)
        self.text_open = False
        if tag not in VOID:
            self.open[tag].append(len(self.stack))
            self.stack.append(i)

    def _pop_to(self, index):
        while len(self.stack) > index:
            self.open[self.tree.tag[self.stack.pop()]].pop()

    def _innermost(self, tags):
        return max((self.open[tag][-1] for tag in tags if self.open.get(tag)), default=0)

    def _find_open(self, tags, bounds):
        """Place of the innermost open element of `tags`, if no `bounds` element is open inside it."""
        pos = len(self.stack) - 1
        if pos and self.tree.tag[self.stack[pos]] in tags:
            return pos
        pos = self._innermost(tags)
        return pos if pos and pos >= self._innermost(bounds) else -1

    def _close_implied(self, tag):
        if tag in CLOSES_P:
            pos = self._find_open(("p",), SCOPE)
            if pos > 0:
                self._pop_to(pos)
        if tag == "li":
            pos = self._find_open(("li",), ITEM_BOUNDS)
            if pos > 0:
                self._pop_to(pos)
        elif tag in ("dd", "dt"):
            pos = self._find_open(("dd", "dt"), ITEM_BOUNDS)
            if pos > 0:
                self._pop_to(pos)
        elif tag in ("td", "th"):
            pos = self._find_open(("td", "th"), {"table", "tr", "html", "template"})
            if pos > 0:
                self._pop_to(pos)
        elif tag == "tr":
            pos = self._find_open(("tr", "td", "th"), {"table", "tbody", "thead", "tfoot", "html"})
            if pos > 0:
                self._pop_to(pos)
        elif tag in ("tbody", "thead", "tfoot"):
            pos = self._find_open(("tbody", "thead", "tfoot", "tr", "td", "th"), {"table", "html"})
            if pos > 0:
                self._pop_to(pos)

    def parse_starttag(self, i):
        end = self.rawdata.find(">", i) + 1
        text = self.rawdata[i:end]
        read = _READ_TAGS.get(text)
        if read:
            self.handle_starttag(*read)
            return end
        after = super().parse_starttag(i)
        # A tag like <script> also changes how the text after it is read.
        if after == end and self.cdata_elem is None and len(_READ_TAGS) < MAX_READ_TAGS and len(text) < 200 and _PLAIN_TAG.fullmatch(text):
            _READ_TAGS[text] = self.last_tag
        return after

    def handle_starttag(self, tag, attrs):
        if type(attrs) is list:
            # Of repeated attributes the first counts.
            attrs = {k: "" if v is None else v for k, v in reversed(attrs)}
        self.last_tag = tag, attrs
        if tag in CLOSING:
            self._close_implied(tag)
        self._open(tag, attrs)

    def handle_startendtag(self, tag, attrs):
        # A self-closing slash means nothing on non-void elements.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.tree.tag[self.stack[-1]] == tag:
            self.text_open = False
            self.stack.pop()
            self.open[tag].pop()
            return
        if tag in TABLE_PARTS:
            bounds = frozenset(("table", "template", "html"))
        else:
            bounds = SCOPE if tag in SPECIAL else SPECIAL
        pos = self._find_open((tag,), bounds - {tag})
        if pos > 0:
            self.text_open = False
            self._pop_to(pos)

    def handle_data(self, data):
        element = self.stack[-1]
        texts = self.tree.texts[element]
        if self.text_open and texts:
            texts[-1] += data
        else:
            self.tree.nodes.append((element, len(texts)))
            texts.append(data)
        self.text_open = True

    def read_plain(self, html):
        """Read a whole page several times faster than `feed`, if its markup is plain.

        Returns False as soon as it isn't; the tree is then of no use.
        """
        pieces = _ANY_TAG.split(html)
        place, text = 0, pieces[0]
        while True:
            if "<" in text:
                return False
            if text:
                self.handle_data(unescape(text) if "&" in text else text)
            place += 2
            if place > len(pieces):
                return True
            mark, text = pieces[place - 1], pieces[place]
            if mark[1] == "/":
                found = _END_TAG.fullmatch(mark)
                if not found:
                    return False
                self.handle_endtag(found[1].lower())
            elif read := _READ_TAGS.get(mark) or _read_tag(mark):
                self.handle_starttag(*read)
                if read[0] in RAW_TEXT:
                    end = f"</{read[0]}>"
                    if read[0] not in SCRIPTS:
                        if pieces[place + 1 : place + 2] != [end]:
                            return False
                        continue
                    try:
                        last = pieces.index(end, place)
                    except ValueError:
                        return False
                    script = "".join(pieces[place:last])
                    if "<!--" in script or end[:-1] in script.lower():
                        return False
                    if script:
                        self.handle_data(script)
                    place, text = last - 1, ""
            elif _COMMENT.fullmatch(mark):
                self.text_open = False
            else:
                return False

    def updatepos(self, i, j):
        # Counting lines takes a tenth of the time, and nothing asks for them.
        return j

    def parse_marked_section(self, i, report=1):
        # A section like <![if ...]> is a comment up to the next >.
        return self.parse_bogus_comment(i, report)

    def handle_comment(self, data):
        self.text_open = False

    def handle_decl(self, decl):
        self.text_open = False

    def handle_pi(self, data):
        self.text_open = False

    def unknown_decl(self, data):
        self.text_open = False


def _read_tag(text):
    """(tag, attributes) of a plain start tag without character references, else None."""
    if "&" in text or not _PLAIN_TAG.fullmatch(text):
        return None
    name = text[1:-1].split(" ", 1)[0].lower()
    read = name, {k.lower(): v for k, v in reversed(_ATTRIBUTE.findall(text))}
    if len(_READ_TAGS) < MAX_READ_TAGS and len(text) < 200 and name not in RAW_TEXT:
        _READ_TAGS[text] = read
    return read


def parse(html: str | None) -> Tree:
    """Build the element tree of one page."""
    b = _Builder()
    if html and not b.read_plain(html):
        b = _Builder()
        b.feed(html)
        b.close()
    t = b.tree
    # Subtree ranges: elements are numbered in document order, so the
    # subtree of i is [i, end[i]).
    for i in range(len(t.tag) - 1, 0, -1):
        p = t.parent[i]
        if t.end[i] > t.end[p]:
            t.end[p] = t.end[i]
    t.end[0] = len(t.tag)
    return t


_COMPOUND = re.compile(r"^([a-zA-Z][a-zA-Z0-9-]*|\*)?((?:\.[A-Za-z0-9_-]+)*)((?::nth-child\(\d+\))*)$")


def compile_selector(selector: str):
    """Parse a selector into [(combinator, tag, classes, nths)], left to right."""
    tokens = selector.replace(">", " > ").split()
    steps = []
    comb = " "
    for tok in tokens:
        if tok == ">":
            comb = ">"
            continue
        m = _COMPOUND.match(tok)
        if not m:
            raise ValueError(f"unsupported selector part: {tok!r}")
        tag = (m.group(1) or "*").lower()
        classes = frozenset(c for c in m.group(2).split(".") if c)
        nths = tuple(int(n) for n in re.findall(r"\d+", m.group(3)))
        steps.append((comb, None if tag == "*" else tag, classes, nths))
        comb = " "
    if not steps:
        raise ValueError("empty selector")
    return steps


def _matches(t: Tree, i: int, step) -> bool:
    _, tag, classes, nths = step
    if tag is not None and t.tag[i] != tag:
        return False
    if classes and not classes <= t.classes(i):
        return False
    for n in nths:
        if t.nth[i] != n:
            return False
    return True


def _chain(t: Tree, i: int, steps, k: int, lo: int, hi: int, seen: dict) -> bool:
    """Does element i match steps[k], with steps[:k] matched by ancestors in [lo, hi)?

    `seen` keeps, for elements already asked about, whether they or an
    ancestor match a part of the chain, so deep nesting is climbed once.
    """
    if not _matches(t, i, steps[k]):
        return False
    if k == 0:
        return True
    comb = steps[k][0]
    p = t.parent[i]
    if comb == ">":
        return lo <= p < hi and p > 0 and _chain(t, p, steps, k - 1, lo, hi, seen)
    found, climbed = False, []
    while p > 0 and lo <= p < hi and not found:
        if (p, k) in seen:
            found = seen[p, k]
            break
        climbed.append((p, k))
        found = _chain(t, p, steps, k - 1, lo, hi, seen)
        p = t.parent[p]
    seen.update(dict.fromkeys(climbed, found))
    return found


def select(t: Tree, steps, scopes=None):
    """Elements matching `steps`, inside each scope element in turn."""
    if scopes is None:
        scopes = [0]
    out = []
    last = len(steps) - 1
    tag = steps[last][1]
    candidates = t.by_tag.get(tag, []) if tag is not None else None
    for s in scopes:
        lo, hi, seen = s, t.end[s], {}
        if candidates is None:
            pool = range(max(lo, 1), hi)
        else:
            pool = candidates[bisect_left(candidates, lo) : bisect_left(candidates, hi)]
        for i in pool:
            if _chain(t, i, steps, last, lo, hi, seen):
                out.append(i)
    return out


def texts_of(t: Tree, elements):
    """Direct text nodes of the elements, concatenated in order."""
    out = []
    for i in elements:
        out.extend(t.texts[i])
    return out


def content_of(t: Tree, i: int, without: int | None = None) -> str:
    """All text inside an element in document order, leaving out one descendant's."""
    parts = []
    for number in range(t.first_node[i], len(t.nodes)):
        element, place = t.nodes[number]
        if not i <= element < t.end[i]:
            break
        if without is None or not without <= element < t.end[without]:
            parts.append(t.texts[element][place])
    return "".join(parts)


def child_of(t: Tree, i: int, tag: str) -> int | None:
    """The first child of an element with this tag."""
    same = t.by_tag.get(tag, [])
    inside = range(bisect_left(same, i), bisect_left(same, t.end[i]))
    return next((same[j] for j in inside if t.parent[same[j]] == i), None)


def labels_of(t: Tree, elements, tag: str):
    """Text of each element's first `tag` child, or "" without one."""
    children = [child_of(t, i, tag) for i in elements]
    return ["" if child is None else content_of(t, child) for child in children]


def unlabelled_of(t: Tree, elements, tag: str):
    """Text of each element outside its first `tag` child."""
    return [content_of(t, i, child_of(t, i, tag)) for i in elements]


def attrs_of(t: Tree, elements, name: str):
    """Values of an attribute, skipping elements without it."""
    return [t.attrs[i][name] for i in elements if name in t.attrs[i]]


def _lister(what: str):
    if what == "text":
        return texts_of
    if what == "content":
        return lambda t, elements: [content_of(t, i) for i in elements]
    if what.startswith("@"):
        return lambda t, elements: attrs_of(t, elements, what[1:])
    kind, tag = what.split()
    listed = {"label": labels_of, "beside": unlabelled_of}[kind]
    return lambda t, elements: listed(t, elements, tag)


# Pages parsed at once; the lists taken from them need several times as much memory.
SLICE_BYTES = 1 << 20


def batch_extractor(specs, keep, html_col):
    """A `mapInArrow` function: parse `html_col` once per row and add one
    list<string> column per spec, keeping the `keep` columns.

    A spec ends with what to list: "text" (direct text nodes), "content" (an
    element's whole text), "label TAG" (that of its first TAG child), "beside
    TAG" (the text around that child) or "@NAME" (an attribute).

    Pages are parsed in slices of about `SLICE_BYTES`, so that the memory of a
    task doesn't grow with the number of pages in a batch.
    """
    compiled = []
    for name, scope, selector, what in specs:
        compiled.append((name, scope, compile_selector(scope) if scope else None, compile_selector(selector), _lister(what)))

    def run(batches):
        import pyarrow as pa

        list_type = pa.list_(pa.string())

        def extract(batch):
            htmls = batch.column(batch.schema.get_field_index(html_col)).to_pylist()
            outs = [[] for _ in compiled]
            for html in htmls:
                t = parse(html)
                scopes = {}
                for j, (_, scope, scope_steps, steps, listed) in enumerate(compiled):
                    if scope_steps is None:
                        within = None
                    else:
                        within = scopes.get(scope)
                        if within is None:
                            within = scopes[scope] = select(t, scope_steps)
                    els = select(t, steps, within)
                    outs[j].append(listed(t, els))
            cols = [batch.column(batch.schema.get_field_index(c)) for c in keep]
            cols += [pa.array(o, type=list_type) for o in outs]
            return pa.RecordBatch.from_arrays(cols, names=list(keep) + [c[0] for c in compiled])

        for batch in batches:
            rows = max(1, batch.num_rows * SLICE_BYTES // max(batch.nbytes, 1))
            for start in range(0, batch.num_rows, rows):
                yield extract(batch.slice(start, rows))
        # Workers wait for further tasks; what they no longer need goes back to the system.
        pa.default_memory_pool().release_unused()

    return run
