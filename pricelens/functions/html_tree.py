"""A minimal element tree over the standard library's ``html.parser``.

Only what the page extractors need: elements with attributes and children,
text nodes, document-order search by tag, class token and id, an element's
"sole text" and its full text.  Tree rules:

* void elements (``img``, ``br``, ...) never take children;
* an end tag closes the most recent open element of that name and everything
  opened after it; an end tag with no open element of that name is ignored;
* nothing is closed implicitly, so an unclosed ``li`` contains what follows;
* entities are decoded in text and attribute values;
* adjacent text is one text node; comments are children but not text.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

VOID_ELEMENTS = frozenset({
    "area", "base", "basefont", "bgsound", "br", "col", "command", "embed", "frame", "hr",
    "image", "img", "input", "isindex", "keygen", "link", "menuitem", "meta", "nextid",
    "param", "source", "spacer", "track", "wbr"})


class Comment(str):
    """A comment child; counts as a child but contributes no text."""


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Element | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Element | str] = []
        self.parent = parent

    # -- search -----------------------------------------------------------
    def descendants(self) -> Iterator[Element]:
        """Descendant elements in document order (iterative, so deep pages are fine)."""
        stack = [iter(self.children)]
        while stack:
            for child in stack[-1]:
                if isinstance(child, Element):
                    yield child
                    stack.append(iter(child.children))
                    break
            else:
                stack.pop()

    def has_class(self, name: str) -> bool:
        value = self.attrs.get("class")
        return value is not None and (value == name or name in value.split())

    def find_all(self, tag: str | None = None, cls: str | None = None,
                 id_: str | None = None) -> Iterator[Element]:
        for el in self.descendants():
            if tag is not None and el.tag != tag:
                continue
            if cls is not None and not el.has_class(cls):
                continue
            if id_ is not None and el.attrs.get("id") != id_:
                continue
            yield el

    def find(self, tag: str | None = None, cls: str | None = None,
             id_: str | None = None) -> Element | None:
        return next(self.find_all(tag, cls, id_), None)

    def next_sibling_element(self, tag: str | None = None) -> Element | None:
        """First later sibling element (of ``tag`` if given)."""
        if self.parent is None:
            return None
        siblings = self.parent.children
        found = False
        for node in siblings:
            if node is self:
                found = True
                continue
            if found and isinstance(node, Element) and (tag is None or node.tag == tag):
                return node
        return None

    # -- text -------------------------------------------------------------
    def sole_text(self) -> str | None:
        """The only child if it is text, or the only child element's sole text, else None."""
        node: Element = self
        while True:
            if len(node.children) != 1:
                return None
            child = node.children[0]
            if isinstance(child, Comment):
                return None
            if isinstance(child, str):
                return str(child)
            node = child

    def text(self) -> str:
        """All descendant text in document order (comments excluded)."""
        parts: list[str] = []
        stack: list[Element | str] = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                stack.extend(reversed(node.children))
            elif not isinstance(node, Comment):
                parts.append(node)
        return "".join(parts)


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("[document]", {}, None)
        self.stack = [self.root]

    def _element(self, tag: str, attrs) -> Element:
        values: dict[str, str] = {}
        for key, value in attrs:
            values[key] = "" if value is None else value
        parent = self.stack[-1]
        el = Element(tag, values, parent)
        parent.children.append(el)
        return el

    def handle_starttag(self, tag, attrs):
        el = self._element(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self._element(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        children = self.stack[-1].children
        if children and isinstance(children[-1], str) and not isinstance(children[-1], Comment):
            children[-1] = children[-1] + data
        else:
            children.append(data)

    def parse_marked_section(self, i, report=1):
        """Read ``<![name[`` as a comment up to the next ``>``, as browsers do, except for CDATA."""
        if self.rawdata.startswith("<![CDATA[", i):
            return super().parse_marked_section(i, report)
        return self.parse_bogus_comment(i)

    def handle_comment(self, data):
        self.stack[-1].children.append(Comment(data))


def parse(html: str) -> Element:
    """Parse a page into its document element."""
    builder = _Builder()
    builder.feed(html)
    builder.close()
    return builder.root
