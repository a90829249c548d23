"""A small HTML tree for per-page extraction inside Arrow-batched tasks.

Stored pages are ordinary, sometimes broken HTML: unclosed table cells, stray closing tags,
entities, markup inside scripts. Spark's XPath functions reject such input, so each page is parsed
once into a light tree. Most pages are cut at every ``<``; tags that a shop repeats on all its pages are then
read only once. Pages with ``<`` or ``>`` inside an attribute are split by one regular expression, and those
with anything else by the standard library's tolerant tokenizer. Each way is several times slower than the one
before, and all give the same tree for ordinary markup:

- entities in text and attributes are decoded;
- text inside ``script`` and ``style`` is dropped, so markup in scripts never counts;
- a start tag of a table cell, row, list item or definition term/description closes an open
  sibling of its kind, as browsers do; an end tag closes up to the matching open element and is
  ignored when nothing matches;
- the first occurrence of a repeated attribute wins;
- a comment ends a text node;
- markup that the tokenizer cannot read at all counts as a comment.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW_TEXT = frozenset(("script", "style"))

# Start tag -> (open tags it closes, tags that bound the search).
IMPLIED_END = {
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "td", "th"}, {"table", "tbody", "thead", "tfoot"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "li": ({"li"}, {"ul", "ol"}),
    "p": ({"p"}, {"div", "body"}),
    "option": ({"option"}, {"select"}),
}


# A text and the markup after it: an element without markup inside, a tag, a comment, a declaration, the end, or
# all the rest from the first markup of another kind.
_ATTRIBUTE = r"""[^\s"'<>/=]+(?:=(?:"[^"]*"|'[^']*'|[^\s"'<>=`]+))?"""
_MARKUP = re.compile(rf"""([^<]*)(?:
    <((?i:script|style))((?:[ \t\n\r\f]+{_ATTRIBUTE})*)[ \t\n\r\f]*>[\s\S]*?</\s*(?i:\2)\s*>
    |<(/?)([a-zA-Z][-.a-zA-Z0-9:_]*)((?:[ \t\n\r\f]+{_ATTRIBUTE})*)[ \t\n\r\f]*(/?)>
    |(<!--(?!-?>)[^-]*(?:-[^-]+)*-->)
    |<(?:!(?i:doctype)|\?)[^>]*>
    |\Z
    |(<[\s\S]*))""", re.VERBOSE)
_TAG = re.compile(rf"(/?)([a-zA-Z][-.a-zA-Z0-9:_]*)((?:[ \t\n\r\f]+{_ATTRIBUTE})*)[ \t\n\r\f]*(/?)")
_LONGEST_KEPT = 200            # longer tags are read anew each time, so that they do not fill the memory
_ATTRIBUTES = re.compile(r"""([^\s"'<>/=]+)(?:=(?:"([^"]*)"|'([^']*)'|([^\s"'<>=`]+)))?""")


class Node:
    __slots__ = ("tag", "attrs", "children", "parent", "place")

    def __init__(self, tag: str, attrs: dict, parent: "Node"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent: Node | None = parent
        siblings = parent.children
        self.place = len(siblings)
        siblings.append(self)

    def get(self, name: str, default=None):
        return self.attrs.get(name, default)

    def nodes(self):
        """Descendant elements and text nodes in document order, however deeply they are nested."""
        waiting = self.children[::-1]
        while waiting:
            node = waiting.pop()
            yield node
            if isinstance(node, Node):
                waiting.extend(reversed(node.children))

    def elements(self):
        """Descendant elements in document order."""
        return (n for n in self.nodes() if isinstance(n, Node))

    def find_all(self, tag: str):
        return (n for n in self.elements() if n.tag == tag)

    def find(self, tag: str, **attrs):
        for n in self.elements():
            if n.tag == tag and all(n.attrs.get(k.replace("_", "-")) == v for k, v in attrs.items()):
                return n
        return None

    def texts(self):
        """Descendant text nodes in document order."""
        return (n for n in self.nodes() if not isinstance(n, Node))

    def first_text(self):
        """The first text node, direct or descendant (even if only white space), or None."""
        if not self.children:
            return None
        first = self.children[0]
        return first if isinstance(first, str) else next(self.texts(), None)

    def element_children(self):
        return [c for c in self.children if isinstance(c, Node)]

    def next_sibling(self, tag: str):
        """The first following sibling element with ``tag``."""
        if self.parent is None:
            return None
        siblings = self.parent.children
        for i in range(self.place + 1, len(siblings)):
            if isinstance(siblings[i], Node) and siblings[i].tag == tag:
                return siblings[i]
        return None

    def has_ancestor(self, test) -> bool:
        p = self.parent
        while p is not None:
            if test(p):
                return True
            p = p.parent
        return False


class Page(Node):
    """The root of a page. It lists its elements, in document order, all and by tag."""

    __slots__ = ("listed", "by_tag")

    def __init__(self):
        self.tag, self.attrs, self.children, self.parent, self.place = "#document", {}, [], None, 0
        self.listed: list[Node] = []
        self.by_tag: dict[str, list[Node]] | None = None

    def elements(self):
        return iter(self.listed)

    def find_all(self, tag: str):
        if self.by_tag is None:
            self.by_tag = {}
            for node in self.listed:
                self.by_tag.setdefault(node.tag, []).append(node)
        return iter(self.by_tag.get(tag, ()))

    def release(self) -> None:
        """Part the nodes from their parents, after which the page is freed as soon as nothing refers to it.

        Otherwise only the garbage collector frees it, which takes about as long as reading the page.
        """
        for node in self.listed:
            node.parent = None


def _close_implied(stack: list[Node], tag: str) -> None:
    closes, bounds = IMPLIED_END[tag]
    for i in range(len(stack) - 1, 0, -1):
        t = stack[i].tag
        if t in closes:
            del stack[i:]
            return
        if t in bounds:
            return


def _close(stack: list[Node], tag: str) -> None:
    for i in range(len(stack) - 1, 0, -1):
        if stack[i].tag == tag:
            del stack[i:]
            return


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Page()
        self.stack: list[Node] = [self.root]
        self.after_comment = False

    def _attrs(self, pairs) -> dict:
        out: dict = {}
        for k, v in pairs:
            if k not in out:
                out[k] = "" if v is None else v
        return out

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        if tag not in VOID:
            self.stack.append(self.root.listed[-1])

    def handle_startendtag(self, tag, attrs):
        if tag in IMPLIED_END:
            _close_implied(self.stack, tag)
        self.root.listed.append(Node(tag, self._attrs(attrs), self.stack[-1]))

    def handle_endtag(self, tag):
        _close(self.stack, tag)

    def parse_marked_section(self, i, report=1):
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:                  # an unknown keyword, as in <![foo[...]]>
            return self.parse_bogus_comment(i)

    def handle_comment(self, data):
        self.after_comment = True

    def handle_data(self, data):
        current = self.stack[-1]
        if current.tag in RAW_TEXT:
            return
        kids = current.children
        if kids and isinstance(kids[-1], str) and not self.after_comment:
            kids[-1] += data
        else:
            kids.append(data)
        self.after_comment = False


def _attributes(written: str) -> dict:
    out: dict = {}
    for name, double, single, bare in _ATTRIBUTES.findall(written):
        name, value = name.lower(), double or single or bare
        if name not in out:
            out[name] = unescape(value) if "&" in value else value
    return out


# What a piece of markup does to the tree: an element with content, one of `IMPLIED_END`, one without content, a
# script or style element, an end tag, or nothing.
_OPEN, _SIBLING, _SINGLE, _RAW, _END, _IGNORED = range(6)


def _read_tag(markup: str) -> tuple[int, str, dict] | None:
    """What the markup between ``<`` and ``>`` does, its tag and attributes; None if it is not a plain tag."""
    if markup[:1] == "?" or markup[:8].lower() == "!doctype":
        return _IGNORED, "", {}
    found = _TAG.fullmatch(markup)
    if found is None:
        return None
    end, tag, written, closed = found.groups()
    tag = tag.lower()
    if end:
        return None if written or closed else (_END, tag, {})
    attrs = _attributes(written) if written else {}
    if closed or tag in VOID:
        return _SINGLE, tag, attrs
    return _RAW if tag in RAW_TEXT else _SIBLING if tag in IMPLIED_END else _OPEN, tag, attrs


_known_tags: dict[str, tuple[int, str, dict]] = {}
_MOST_KNOWN = 1 << 13


def _new_tag(markup: str) -> tuple[int, str, dict] | None:
    """`_read_tag`, kept in `_known_tags`. These are emptied when full, as most pages repeat only a few tags."""
    read = _read_tag(markup)
    if read is not None and len(markup) <= _LONGEST_KEPT:
        if len(_known_tags) >= _MOST_KNOWN:
            _known_tags.clear()
        _known_tags[markup] = read
    return read


def _after_comment(piece: str, pieces: Iterator[str]) -> str | None:
    """The text after the comment that begins with ``piece``, or None if the comment is an odd one."""
    if piece.startswith(("!-->", "!--->")):
        return None
    piece = piece[3:]
    while piece is not None:
        inside, found, text = piece.partition("-->")
        if "--" in inside or found and inside.endswith("-"):
            return None
        if found:
            return text
        piece = next(pieces, None)
    return None


def _after_raw(tag: str, pieces: Iterator[str]) -> str | None:
    """The text after the end of an open script or style element, or None if it does not end."""
    for piece in pieces:
        if piece[:1] == "/":
            markup, found, text = piece.partition(">")
            if found and markup[1:].strip().lower() == tag:
                return text
    return None


def _cut_page(body: str) -> Page | None:
    """The page as a tree, or None if a ``<`` or ``>`` in it does not begin or end a tag, comment or declaration."""
    root = Page()
    listed, stack, current = root.listed, [root], root
    known, after_comment = _known_tags.get, False
    pieces = iter(body.split("<"))
    text = next(pieces)
    if text:
        root.children.append(unescape(text))
    for piece in pieces:
        markup, found, text = piece.partition(">")
        read = known(markup) or _new_tag(markup)
        if read is None:
            text = _after_comment(piece, pieces) if piece.startswith("!--") else None
            if text is None:
                return None
            after_comment = True
        elif not found:
            return None
        else:
            does, tag, attrs = read
            if does == _END:
                if current.tag == tag:
                    stack.pop()
                else:
                    _close(stack, tag)
                current = stack[-1]
            elif does != _IGNORED:
                if does == _SIBLING or does == _SINGLE and tag in IMPLIED_END:
                    _close_implied(stack, tag)
                    current = stack[-1]
                node = Node(tag, attrs, current)
                listed.append(node)
                if does <= _SIBLING:
                    stack.append(node)
                    current = node
                    if text:
                        node.children.append(unescape(text) if "&" in text else text)
                        after_comment = False
                    continue
                if does == _RAW:
                    text = _after_raw(tag, pieces)
                    if text is None:
                        return None
        if text:
            if "&" in text:
                text = unescape(text)
            kids = current.children
            if kids and not after_comment and isinstance(kids[-1], str):
                kids[-1] += text
            else:
                kids.append(text)
            after_comment = False
    return root


def _ordinary_page(body: str) -> Page | None:
    """The page as a tree, or None if it has markup that `_MARKUP` does not tell apart."""
    found = _MARKUP.findall(body)
    if any(token[8] for token in found[-2:]):
        return None
    root = Page()
    listed, stack, current = root.listed, [root], root
    after_comment = False
    for text, raw, raw_attrs, end, tag, attrs, closed, comment, _ in found:
        if text:
            if "&" in text:
                text = unescape(text)
            kids = current.children
            if kids and not after_comment and isinstance(kids[-1], str):
                kids[-1] += text
            else:
                kids.append(text)
            after_comment = False
        if end:
            if attrs or closed:
                return None
            tag = tag.lower()
            if current.tag == tag:
                stack.pop()
            else:
                _close(stack, tag)
            current = stack[-1]
        elif tag:
            tag = tag.lower()
            if tag in IMPLIED_END:
                _close_implied(stack, tag)
                current = stack[-1]
            node = Node(tag, _attributes(attrs) if attrs else {}, current)
            listed.append(node)
            if not closed and tag not in VOID:
                if tag in RAW_TEXT:
                    return None
                stack.append(node)
                current = node
        elif raw:
            listed.append(Node(raw.lower(), _attributes(raw_attrs), current))
        elif comment:
            after_comment = True
    return root


def _any_page(body: str) -> Page:
    builder = _TreeBuilder()
    builder.feed(body)
    builder.close()
    return builder.root


def parse_html(body: str) -> Page:
    """The page as a tree (see module notes); never raises on malformed markup."""
    return _cut_page(body) or _ordinary_page(body) or _any_page(body)


def collapse_space(text: str | None) -> str:
    """Trim and collapse runs of space, tab, CR and LF to one space; '' for None."""
    if text is None:
        return ""
    out = []
    for part in text.replace("\t", " ").replace("\r", " ").replace("\n", " ").split(" "):
        if part:
            out.append(part)
    return " ".join(out)
