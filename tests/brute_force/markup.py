"""Parse HTML into an element tree for text extraction and selector matching."""

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

from tests.brute_force.values import first

VOID_TAGS = {"br", "hr", "img", "input", "link", "meta"}


@dataclass
class Element:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    def __getitem__(self, name):
        return self.attributes.get(name) or ""

    def words(self):
        if self.tag not in ("script", "style"):
            for child in self.children:
                yield from child.split() if isinstance(child, str) else child.words()


class Page(HTMLParser):
    def __init__(self, text):
        super().__init__()
        self.root = Element("", {})
        self.path, self.elements = [self.root], []
        self.feed(text or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        self.elements.append(Element(tag, dict(reversed(attrs))))
        self.path[-1].children.append(self.elements[-1])
        if tag not in VOID_TAGS:
            self.path.append(self.elements[-1])

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        del self.path[max(depths, default=len(self.path)) :]
        self.handle_data(" ")

    def handle_data(self, data):
        children = self.path[-1].children
        children.append(
            children.pop() + data
            if children and isinstance(children[-1], str)
            else data
        )

    def handle_comment(self, data):
        self.handle_data(" ")

    handle_decl = handle_pi = handle_comment


def extract_text(text):
    return (
        " ".join(Page(text).root.words())
        if set(text or "") & set("<>")
        else (text or "").strip()
    )


def scripts(text):
    return [
        element.children[0]
        for element in Page(text).elements
        if element.tag == "script" and element.children
    ]


DESCRIPTION_RULES = [
    lambda e: "description" in e["class"],
    lambda e: "detail" in e["class"],
    lambda e: "description" in e["id"],
    lambda e: "detail" in e["id"],
    lambda e: e.tag == "article",
    lambda e: "content" in e["class"].split(),
    lambda e: e.tag == "main",
]
APPLY_RULES = [
    lambda e: e.tag == "a" and "apply" in e["href"],
    lambda e: e.tag == "a" and "application" in e["href"],
    lambda e: e.tag == "a" and "apply" in e["class"],
    lambda e: e.tag == "a" and "apply" in e["id"],
    lambda e: e.tag == "button" and "apply" in e["onclick"],
    lambda e: "apply-button" in e["class"].split(),
    lambda e: "apply-btn" in e["class"].split(),
    lambda e: e["id"] == "apply",
]


def find_rule_matches(page, rules):
    """Return (1-based rule number, first matching element) for each rule that has a match."""
    first_matches = (
        (rule_no, first(filter(rule, page.elements)))
        for rule_no, rule in enumerate(rules, 1)
    )
    return [(rule_no, element) for rule_no, element in first_matches if element]


def extract_text_by_selector(text, selector):
    """Return the text of the first element matching a single-element or ``parent > child`` CSS selector, or None."""
    pattern = r'(?:([\w-]+) > )?([\w-]+)?(?:#([\w-]+)|\.([\w-]+)|\[([\w-]+)="(.*)"])?'
    parent_tag, tag, id_, class_, attribute, value = re.fullmatch(
        pattern, selector
    ).groups()
    page = Page(text)
    parent_tags = {
        id(child): element.tag
        for element in page.elements
        for child in element.children
    }
    for element in page.elements:
        matches_tags = parent_tag in (None, parent_tags.get(id(element))) and tag in (
            None,
            element.tag,
        )
        matches_id_and_class = id_ in (None, element["id"]) and class_ in (
            None,
            *element["class"].split(),
        )
        if (
            matches_tags
            and matches_id_and_class
            and (attribute is None or element[attribute] == value)
        ):
            return " ".join(element.words())
    return None
