"""A small, forgiving HTML element tree on the standard-library parser.

It keeps void elements childless, closes unclosed elements when an ancestor
closes, ignores stray end tags, treats script and style bodies as text, and
decodes character references.  Selectors cover what stored listing and detail
pages need: tag, class, descendant and adjacent-sibling steps, direct text
and attributes.  Parsing is per page; Spark distributes the pages.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
        "track", "wbr"}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag, self.attrs, self.children, self.parent = tag, attrs, [], parent

    @property
    def classes(self) -> set[str]:
        return set((self.attrs.get("class") or "").split())

    def elements(self) -> list["Node"]:
        return [c for c in self.children if isinstance(c, Node)]

    def direct_text(self) -> str:
        return "".join(c for c in self.children if isinstance(c, str))

    def iter(self):
        """All elements below this one in document order; the depth of a page is not limited."""
        waiting = self.elements()[::-1]
        while waiting:
            node = waiting.pop()
            yield node
            waiting.extend(node.elements()[::-1])

    def find_all(self, tag: str | None = None, cls: str | None = None) -> list["Node"]:
        return [n for n in self.iter() if (tag is None or n.tag == tag) and (cls is None or cls in n.classes)]

    def find(self, tag: str | None = None, cls: str | None = None) -> "Node | None":
        for n in self.iter():
            if (tag is None or n.tag == tag) and (cls is None or cls in n.classes):
                return n
        return None

    def next_element(self) -> "Node | None":
        if self.parent is None:
            return None
        sibs = self.parent.children
        i = next(k for k, c in enumerate(sibs) if c is self)
        for c in sibs[i + 1:]:
            if isinstance(c, Node):
                return c
        return None

    def previous_element(self) -> "Node | None":
        if self.parent is None:
            return None
        sibs = self.parent.children
        i = next(k for k, c in enumerate(sibs) if c is self)
        for c in reversed(sibs[:i]):
            if isinstance(c, Node):
                return c
        return None

    def has_ancestor(self, tag: str, cls: str | None = None) -> bool:
        p = self.parent
        while p is not None:
            if p.tag == tag and (cls is None or cls in p.classes):
                return True
            p = p.parent
        return False


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.cur.children.append(Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur))

    def handle_endtag(self, tag):
        p = self.cur
        while p is not None and p.tag != tag:
            p = p.parent
        if p is not None and p.parent is not None:
            self.cur = p.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse(html: str) -> Node:
    b = _TreeBuilder()
    try:
        b.feed(html or "")
        b.close()
    except Exception:  # a broken page keeps what was parsed so far
        pass
    return b.root
