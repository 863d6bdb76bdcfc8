"""A small element tree over Python's html.parser, enough to select elements by tag and class, read
attributes and get text with tags removed and entities decoded. Script content is read as raw text,
so markup inside a script (such as "</p>") does not end elements early; unclosed tags are closed by the
nearest matching end tag."""

from __future__ import annotations

from html.parser import HTMLParser

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
         "track", "wbr"}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str | None], parent: "Node | None"):
        self.tag, self.attrs, self.children, self.parent = tag, attrs, [], parent

    @property
    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def text(self) -> str:
        out: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(out)

    def find_all(self, tag: str | None = None, cls: str | None = None) -> list["Node"]:
        """Descendant elements in document order matching the tag and class."""
        found: list[Node] = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                continue
            if (tag is None or node.tag == tag) and (cls is None or cls in node.classes):
                found.append(node)
            stack.extend(reversed(node.children))
        return found

    def find(self, tag: str | None = None, cls: str | None = None) -> "Node | None":
        hits = self.find_all(tag, cls)
        return hits[0] if hits else None


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.current = self.root

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: v for k, v in attrs}, self.current)
        self.current.children.append(node)
        if tag not in _VOID:
            self.current = node

    def handle_startendtag(self, tag, attrs):
        self.current.children.append(Node(tag, {k: v for k, v in attrs}, self.current))

    def handle_endtag(self, tag):
        node = self.current
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.current = node.parent

    def handle_data(self, data):
        self.current.children.append(data)


def parse(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def text_lines(text: str) -> list[str]:
    """Lines of a text, each trimmed, empty ones dropped."""
    return [line.strip() for line in text.split("\n") if line.strip()]
