"""A small HTML tree for the shop pages, built with the standard library parser.

Only what the catalog extraction needs: a forgiving tree (void tags never take
children, an end tag closes the nearest open tag of its name and stray end tags
are ignored), descendant search by tag and class, and element text with
entities decoded. A class given with a space must equal the whole class
attribute; a single word matches any class token.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID_TAGS = frozenset(
    ["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"]
)


class Node:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str | None]):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Node | str] = []

    def text(self) -> str:
        """All descendant text, in document order."""
        out: list[str] = []
        stack: list[Node | str] = [self]
        while stack:
            n = stack.pop()
            if isinstance(n, str):
                out.append(n)
            else:
                stack.extend(reversed(n.children))
        return "".join(out)

    def has_class(self, cls: str) -> bool:
        value = self.attrs.get("class")
        if value is None:
            return False
        if " " in cls:
            return value == cls
        return cls in value.split()

    def iter(self):
        """Descendant elements in document order (not including self)."""
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            n = stack.pop()
            yield n
            stack.extend(reversed([c for c in n.children if isinstance(c, Node)]))

    def find_all(self, tag: str, cls: str | None = None) -> list[Node]:
        return [n for n in self.iter() if n.tag == tag and (cls is None or n.has_class(cls))]

    def find(self, tag: str, cls: str | None = None) -> Node | None:
        for n in self.iter():
            if n.tag == tag and (cls is None or n.has_class(cls)):
                return n
        return None


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {})
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, dict(attrs))
        self.stack[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(Node(tag, dict(attrs)))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str) -> Node:
    b = _TreeBuilder()
    b.feed(html)
    b.close()
    return b.root


def text_or_none(node: Node | None) -> str | None:
    return None if node is None else node.text()


# Selectors of the shop's markup (tag, class); a class with a space must match exactly.
MENU = ("li", "rootverticalnav nav-1 category-item")
CATEGORY_BLOCK = ("div", "grid-item-6 clearfix")
CATEGORY_TITLE = ("div", "title_normal")
SUBCATEGORY_LINK = ("a", "clearfix")
PAGE_ITEM = ("li", "page-item")
CARD = ("div", "card-body")
CARD_NAME = ("a", "product-item-link")
CARD_SKU = ("div", "sku")
CARD_PRICE = ("span", "final-price")


def menu_links(root: Node) -> list[tuple[str | None, str | None, str | None]] | None:
    """(category, subcategory, href) of the menu; None when the page has no menu."""
    menu = root.find(*MENU)
    if menu is None:
        return None
    rows = []
    for block in menu.find_all(*CATEGORY_BLOCK):
        title = block.find(*CATEGORY_TITLE)
        category = text_or_none(title.find("a")) if title is not None else None
        for link in block.find_all(*SUBCATEGORY_LINK):
            rows.append((category, text_or_none(link.find("span")), link.attrs.get("href")))
    return rows


def page_labels(root: Node) -> list[str | None]:
    """Text of the first link of every pagination item."""
    return [text_or_none(li.find("a")) for li in root.find_all(*PAGE_ITEM)]


def product_cards(root: Node) -> tuple[list[tuple[str, str, str]], int]:
    """Complete cards as (name, sku, price) text, and the number of incomplete cards."""
    cards, dropped = [], 0
    for card in root.find_all(*CARD):
        name, sku, price = card.find(*CARD_NAME), card.find(*CARD_SKU), card.find(*CARD_PRICE)
        if name is None or sku is None or price is None:
            dropped += 1
        else:
            cards.append((name.text(), sku.text(), price.text()))
    return cards, dropped
