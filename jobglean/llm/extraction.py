"""Extract the main text of web pages with a linear-chain conditional random field (CRF).

A page is a sequence of leaf blocks: the runs of text between block-level tags. The model labels each block as content
or boilerplate based on its ancestors and its own text. Transition weights depend on the DOM distance between adjacent
blocks, so a one-word paragraph tends to get the label of its article, and a long comment the label of its thread.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "button iframe noscript script select style svg template textarea title".split()
)
# Open blocks that each start tag implicitly closes. Any block-level tag closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

# Tag names and class, id and role keywords, grouped by the page section they suggest. The model learns how much weight
# to give each group.
_SECTION_KEYWORDS = {
    "menu": "breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination tags toolbar topbar topnav",
    "header": "header masthead",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related share sharing side sidebar social trending widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification overlay paywall popup",
    "advert": "ad ads adsbygoogle advert advertisement advertising adverts banner promo sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "comments": "comment commentlist comments discussion disqus replies reply respond responses",
    "content": "article body content entry main post prose story text",
}
_SECTION_BY_KEYWORD = {
    keyword: section
    for section, words in _SECTION_KEYWORDS.items()
    for keyword in words.split()
}
# Words that mark a name as a modifier rather than a section type, as in "has-comments" or "category-social".
_LEADING_MODIFIERS = frozenset(
    "author cat category format has is no status tag topic type with without".split()
)
_FINAL_MODIFIERS = frozenset("allowed closed disabled enabled free open".split())
# Words that only describe a section's position or layout, as in "site-footer" or "comment-list".
_LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box container inner item left links list outer page panel posts reader right "
    "section site slot stories thread top user wrap wrapper".split()
)
# Elements whose id is often derived from their heading.
_HEADED_TAGS = frozenset("article h1 h2 h3 h4 h5 h6 main section".split())
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_BOILERPLATE_WORDING = re.compile(
    r"©|\b(?:advertisement|comments?|cookies?|copyright|log ?in|privacy|related|reply|rights reserved|share|sign up"
    r"|sponsored|subscribe)\b"
)
_LONG_NUMERIC_REFERENCE = re.compile(r"&#(\d{9,})")

# DOM distance categories between a block and the previous block.
_SIBLINGS, _COUSINS, _APART = _DISTANCES = range(3)


@dataclass(eq=False)
class _Element:
    """An HTML element with the state inherited from its ancestors. Elements are numbered in document order."""

    tag: str
    number: int
    outer: "_Element | None"  # the nearest block-level ancestor
    tags: frozenset[str]
    parts: frozenset[str]
    hinted: bool
    nearest_part: str
    in_link: bool
    unread: bool
    last_descendant: float = math.inf


@dataclass
class _Block:
    text: str
    link_share: float
    box: _Element  # the block-level element enclosing the text
    holder: _Element  # the innermost element enclosing the longest text fragment


def _classify_element(
    tag: str, attributes: dict[str, str | None]
) -> tuple[set[str], bool]:
    """Return the page sections indicated by an element's markup, and whether it has a weak boilerplate hint.

    A hint is a modifier, an id that may come from a heading ("related-work"), or an extra name on an element that is
    explicitly marked as main content.
    """
    sections = {_SECTION_BY_KEYWORD.get(tag)} - {None}
    hints = set()
    has_content_name = False
    may_have_heading = (
        tag in _HEADED_TAGS or "section" in (attributes.get("class") or "").split()
    )
    for attribute in ("class", "id", "role", "itemprop"):
        for name in (attributes.get(attribute) or "").split():
            words = [word.lower() for word in _NAME.findall(name)]
            if matched_sections := {
                _SECTION_BY_KEYWORD[word]
                for word in words
                if word in _SECTION_BY_KEYWORD
            }:
                is_modifier = (
                    words[0] in _LEADING_MODIFIERS or words[-1] in _FINAL_MODIFIERS
                )
                is_slug = (
                    attribute == "id"
                    and may_have_heading
                    and set(words) - _SECTION_BY_KEYWORD.keys() - _LAYOUT_WORDS
                )
                (hints if is_modifier or is_slug else sections).update(matched_sections)
                has_content_name |= matched_sections == {"content"}
    if (
        tag == "main"
        or tag == "article"
        and has_content_name
        and not sections & {"advert", "comments"}
    ):
        sections, hints = {"content"}, hints | sections
    # Boilerplate takes precedence over content: "comment-text" is a comment and "main-menu" is a menu.
    return sections - {"content"} or sections, bool(hints - {"content"})


class _BlockParser(HTMLParser):
    """Splits a page into leaf blocks at constant cost per tag, even for deeply nested or unbalanced markup."""

    def __init__(self) -> None:
        super().__init__()
        root = _Element(
            "", 0, None, frozenset(), frozenset(), False, "none", False, False
        )
        root.outer = root
        self.open = [root]
        self.boxes = [root]
        self.open_tags = Counter()
        self.elements = 0
        self.pieces = []
        self.blocks = []
        self.title = ""

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
            while self.boxes[-1].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self.handle_endtag(self.boxes[-1].tag)
        if tag in _VOID_TAGS:
            self.handle_data(" " if tag == "br" else "")
            return

        parent, attributes = self.open[-1], dict(attrs)
        skip = (
            tag in _SKIPPED_TAGS
            or "hidden" in attributes
            or bool(_INVISIBLE.search(attributes.get("style") or ""))
        )
        sections, has_hint = (
            (set(), False)
            if tag in ("html", "body")
            else _classify_element(tag, attributes)
        )

        self.elements += 1
        element = _Element(
            tag,
            self.elements,
            self.boxes[-1],
            parent.tags | {tag} if is_block else parent.tags,
            parent.parts | sections,
            parent.hinted or has_hint,
            min(sections, default=parent.nearest_part),
            parent.in_link or tag == "a",
            parent.unread or skip,
        )
        self.open.append(element)
        self.open_tags[tag] += 1
        if is_block:
            self.boxes.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag == "p":
            self.end_block()
        while self.open_tags[tag]:
            element = self.open.pop()
            element.last_descendant = self.elements
            self.open_tags[element.tag] -= 1
            if element is self.boxes[-1]:
                self.end_block()
                self.boxes.pop()
            if element.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self.open[-1].unread:
            self.pieces.append((data, self.open[-1]))
        elif self.open[-1].tag == "title" and not self.title:
            self.title = " ".join(data.split())

    def end_block(self) -> None:
        """Flush the buffered text, emitting inline adverts as a separate block after the enclosing paragraph."""
        fragments, self.pieces = self.pieces, []
        for is_advert in (False, True) if fragments else ():
            self.add_block(
                [
                    fragment
                    for fragment in fragments
                    if ("advert" in fragment[1].parts) == is_advert
                ]
            )

    def add_block(self, fragments: list[tuple[str, _Element]]) -> None:
        raw_text = "".join(data for data, _ in fragments)
        if text := " ".join(raw_text.split()):
            link_density = sum(
                len(data) for data, element in fragments if element.in_link
            ) / len(raw_text.strip())
            text_element = max(
                fragments, key=lambda fragment: len(fragment[0].strip())
            )[1]
            self.blocks.append(
                _Block(text, min(link_density, 1.0), self.boxes[-1], text_element)
            )


def parse_page_blocks(html: str) -> tuple[list[str], list[list[str]], list[int]]:
    """Parse a page into leaf blocks and return their texts, features and DOM distances from the previous block."""
    parser = _BlockParser()
    # HTMLParser rejects unknown marked sections and numeric character references with thousands of digits.
    html = _LONG_NUMERIC_REFERENCE.sub(
        lambda match: f"&#0{match[1].lstrip('0')[:8]}", html.replace("<![", "<!_[")
    )
    parser.feed(html)
    parser.close()
    parser.end_block()
    blocks = parser.blocks
    if not blocks:
        return [], [], []

    # The main container is the element whose children hold the most prose. A headline counts as a paragraph.
    container_scores = Counter()
    for block in blocks:
        prose_score = (len(block.text) + 300 * (block.box.tag == "h1")) * (
            1 - block.link_share
        )
        container = (
            block.box if block.box.tag in ("article", "main") else block.box.outer
        )
        container_scores[container] += prose_score * 0.001 ** len(
            block.holder.parts - {"content"}
        )
    main = max(container_scores, key=container_scores.get)
    has_content_markup = any(
        block.holder.parts - main.parts <= {"content"} <= block.holder.parts
        for block in blocks
    )
    page_length = sum(len(block.text) for block in blocks)

    features, distances = [], []
    for previous, block in zip([None, *blocks], blocks):
        box, text_element, text = block.box, block.holder, block.text
        region = (
            "before"
            if box.number < main.number
            else "after" if box.number > main.last_descendant else "inside"
        )
        own_sections = text_element.parts - main.parts - {"content"}
        markup_label = (
            "boilerplate"
            if own_sections
            else (
                "content"
                if "content" in text_element.parts
                else f"no {has_content_markup}"
            )
        )
        length_bucket = min((text.count(" ") + 1).bit_length(), 7)
        link_bucket = math.ceil(3 * block.link_share)
        features.append(
            [
                "bias",
                f"tag={box.tag}",
                f"parent={box.outer.tag}",
                *(f"ancestor={tag}" for tag in sorted(text_element.tags)),
                *(
                    f"part={section},shared={section in main.parts}"
                    for section in sorted(text_element.parts)
                ),
                f"nearest={text_element.nearest_part}",
                f"hinted={text_element.hinted},marked={markup_label},place={region}",
                f"marked={markup_label}",
                f"marked={markup_label},place={region}",
                f"tag={box.tag},place={region}",
                f"tag={box.tag},nearest={text_element.nearest_part},content={'content' in text_element.parts}",
                f"length={length_bucket}",
                f"thirds of page={3 * len(text) // page_length},suspect={bool(text_element.parts - {'content'})}",
                f"links={link_bucket}",
                f"links={link_bucket},tag={box.tag}",
                f"sentence={text[-1] in '.!?。'}",
                f"title={length_bucket > 1 and text in parser.title}",
                f"wording={length_bucket < 6 and bool(_BOILERPLATE_WORDING.search(text.lower()))},place={region}",
            ]
        )
        if previous is None or previous.holder.parts != text_element.parts:
            distances.append(_APART)
        elif previous.box.outer is box.outer:
            distances.append(_SIBLINGS)
        else:
            is_near = (
                previous.box.outer.outer is box.outer
                or previous.box.outer is box.outer.outer
            )
            distances.append(_COUSINS if is_near else _APART)
    return [block.text for block in blocks], features, distances


@dataclass(frozen=True)
class BlockModel:
    """CRF feature weights for the content label (1), and ``transitions[distance][previous label][label]``."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]


def viterbi(
    scores: list[float], distances: list[int], transitions: list[list[list[float]]]
) -> list[int]:
    """Decode the most likely block labels from content scores. Boilerplate is the initial state and wins ties."""
    best, backpointers = (0.0, -math.inf), []
    for score, distance in zip(scores, distances):
        (stay_out, enter), (leave, stay_in) = transitions[distance]
        to_boilerplate = (best[0] + stay_out, best[1] + leave)
        to_content = (best[0] + enter, best[1] + stay_in)
        backpointers.append(
            (
                int(to_boilerplate[1] > to_boilerplate[0]),
                int(to_content[1] > to_content[0]),
            )
        )
        best = (max(to_boilerplate), max(to_content) + score)

    labels = [int(best[1] > best[0])]
    for backpointer in reversed(backpointers):
        labels.append(backpointer[labels[-1]])
    return labels[-2::-1]


def label_pair_marginals(potentials: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Compute each block's (previous label, label) marginals with a batched forward-backward pass.

    ``potentials`` concatenates the blocks of all sequences; ``positions`` gives their 0-based index in each sequence.
    """
    steps = np.split(
        np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))[:-1]
    )[1:]
    alpha = np.tile([1.0, 0.0], (len(positions), 1))
    beta = np.ones((len(positions), 2))
    for indices in steps:
        forward = (alpha[indices - 1, :, None] * potentials[indices - 1]).sum(axis=1)
        alpha[indices] = forward / forward.sum(axis=1, keepdims=True)
    for indices in reversed(steps):
        backward = (potentials[indices] * beta[indices, None, :]).sum(axis=2)
        beta[indices - 1] = backward / backward.sum(axis=1, keepdims=True)
    joint = alpha[:, :, None] * potentials * beta[:, None, :]
    return joint / joint.sum(axis=(1, 2), keepdims=True)


def _label_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for key, html, main_text in batch.itertuples(index=False):
            texts, features, distances = parse_page_blocks(html)
            content_lines = {" ".join(line.split()) for line in main_text.split("\n")}
            labels = [int(text in content_lines) for text in texts]
            yield pd.DataFrame(
                {
                    "draw": [key],
                    "features": [features],
                    "distances": [distances],
                    "labels": [labels],
                }
            )


def fit_block_model(
    labelled_pages: DataFrame,
    max_pages: int = 600,
    l2_penalty: float = 0.5,
    iterations: int = 120,
) -> BlockModel:
    """Train the CRF on at most ``max_pages`` rows of ``labelled_pages`` (html, main_text), sampled by hash.

    A block is content if it matches a line of ``main_text``. Adam maximises the L2-regularised conditional
    log-likelihood. Rows with a null are ignored. With no training blocks, the model labels everything as boilerplate.
    """
    sample = labelled_pages.select(
        F.xxhash64("html", "main_text").alias("draw"),
        F.make_valid_utf8("html"),
        "main_text",
    )
    schema = "draw long, features array<array<string>>, distances array<int>, labels array<int>"
    pages = (
        sample.dropna()
        .orderBy("draw")
        .limit(max_pages)
        .mapInPandas(_label_blocks, schema)
        .toArrow()
    )
    pages = {
        name: pages.sort_by("draw")[name].combine_chunks()
        for name in ("features", "distances", "labels")
    }
    labels = pages["labels"].flatten().to_numpy()
    distances = pages["distances"].flatten().to_numpy()
    if not len(labels):
        return BlockModel({}, np.zeros((len(_DISTANCES), 2, 2)).tolist())

    positions = np.concatenate(
        [np.arange(length) for length in pages["labels"].value_lengths().to_numpy()]
    )
    block_ids = pages["features"].flatten().value_parent_indices().to_numpy()
    encoded = pages["features"].flatten().flatten().dictionary_encode()
    feature_names = encoded.dictionary.to_pylist()
    feature_ids = encoded.indices.to_numpy().astype(np.intp)
    observed = np.zeros((len(labels), 2, 2))
    observed[
        np.arange(len(labels)), np.where(positions > 0, np.roll(labels, 1), 0), labels
    ] = 1

    parameters, mean, variance = np.zeros((3, len(feature_names) + 4 * len(_DISTANCES)))
    weights = parameters[: len(feature_names)]
    transitions = parameters[len(feature_names) :].reshape(-1, 2, 2)
    for step in range(1, iterations + 1):
        scores = np.bincount(block_ids, weights[feature_ids])
        potentials = np.exp(transitions[distances] + scores[:, None, None] * [0, 1])
        residuals = observed - label_pair_marginals(potentials, positions)
        weight_grads = np.bincount(
            feature_ids, residuals[:, :, 1].sum(axis=1)[block_ids]
        )
        transition_grads = [
            residuals[distances == distance].sum(axis=0).ravel()
            for distance in _DISTANCES
        ]
        gradient = (
            np.concatenate([weight_grads, *transition_grads]) - l2_penalty * parameters
        )
        mean += 0.1 * (gradient - mean)
        variance += 0.1 * (gradient**2 - variance)
        parameters += (
            0.2 * (1 - step / (iterations + 1)) * mean / (np.sqrt(variance) + 1e-8)
        )
    return BlockModel(dict(zip(feature_names, weights.tolist())), transitions.tolist())


def extract_main_text(pages: DataFrame, model: BlockModel) -> DataFrame:
    """Replace ``html`` with ``text`` (one content block per line) and ``n_chars`` (its length in code points).

    Character references are decoded, and whitespace within a block is collapsed to a single space. Scripts, styles,
    controls and hidden elements are always excluded.

    Each row is processed independently and in full, including long, malformed and duplicate pages. A null or empty page
    yields empty text. Existing text and n_chars columns are overwritten, other columns pass through, and empty input
    returns no rows.
    """

    def extract_text(html: str) -> str:
        texts, features, distances = parse_page_blocks(html)
        scores = [
            sum(model.weights.get(name, 0.0) for name in block_features)
            for block_features in features
        ]
        return "\n".join(
            text
            for text, label in zip(texts, viterbi(scores, distances, model.transitions))
            if label
        )

    @F.pandas_udf("string")
    def extract_text_udf(htmls: pd.Series) -> pd.Series:
        return htmls.map(extract_text)

    text = extract_text_udf(F.make_valid_utf8(F.coalesce("html", F.lit(""))))
    return (
        pages.withColumn("text", text)
        .drop("html")
        .withColumn("n_chars", F.length("text").cast("long"))
    )
