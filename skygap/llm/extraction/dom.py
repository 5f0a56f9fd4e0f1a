"""Parse possibly malformed HTML into a tree of block elements with text nodes as leaves."""

import re
from collections import Counter
from html import unescape

import numpy as np

from skygap.llm.extraction.markup import (
    ATTRIBUTE_KEYWORDS,
    BLOCK_KINDS,
    IMPLIED_END_TAGS,
    LINE_BREAK_ELEMENTS,
    RAW_TEXT_ELEMENTS,
    SKIPPED_ELEMENTS,
    VOID_ELEMENTS,
)

KIND_IDS = {kind: i for i, kind in enumerate(BLOCK_KINDS)}
HINT_FLAGS = {hint: 1 << i for i, hint in enumerate(ATTRIBUTE_KEYWORDS)}
# In training pages, data-main="1" labels an element as main text and data-main="0" excludes a nested element.
LABEL_ATTRIBUTE = "data-main"

_KIND_ID_BY_TAG = {
    name: KIND_IDS[kind]
    for kind, names in BLOCK_KINDS.items()
    for name in names.split()
}
_HINT_FLAG_BY_WORD = {
    word: HINT_FLAGS[hint]
    for hint, words in ATTRIBUTE_KEYWORDS.items()
    for word in words.split()
}
_INLINE_CONTAINER_TAGS = frozenset(["p", "h1", *BLOCK_KINDS["heading"].split()])
_MARKUP_RE = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*) ((?: [^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | = )*) >?
           | !-- (?: -?> | .*? (?: --!?> | \Z ))
           | [!?/] [^>]* >? )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# References with thousands of digits exceed Python's integer conversion limit and are not valid code points.
_OVERLONG_CHAR_REF_RE = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_END_TAG_PATTERNS = {
    name: re.compile(rf"</{name}(?:[\s/][^>]*)?(?:>|\Z)", re.IGNORECASE)
    for name in SKIPPED_ELEMENTS
}


class Forest:
    """The DOM nodes of a batch of pages, in document order. Each page starts with a root that is its own parent.

    Attributes:
        end: Exclusive end index of each node's subtree.
        chars: Character count. Like ``link_chars`` and ``stops`` (periods and commas), it is 0 for non-text nodes.
        texts: Text of each leaf, keyed by node index.
    """

    def __init__(self, pages: list[str]) -> None:
        self.rows: list[list[int]] = []
        self.texts: dict[int, str] = {}
        offsets = [0]
        for html in pages:
            _PageParser(self).parse(html)
            offsets.append(len(self.rows))
        self.offsets = np.array(offsets)
        columns = np.ascontiguousarray(np.array(self.rows).T)
        self.end, self.parent, self.depth, self.kind, self.hints, self.label = columns[
            :6
        ]
        self.chars, self.link_chars, self.stops = columns[6:]

    def __len__(self) -> int:
        return len(self.rows)

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.end] - prefix_sums[:-1]

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self where ``mask`` is true, falling back to its root."""
        ancestors = np.where(mask, np.arange(len(self)), self.parent)
        for _ in range(int(self.depth.max()).bit_length()):
            ancestors = ancestors[ancestors]
        return ancestors


class _PageParser:
    """Adds one page to a forest in a single pass, without recursion."""

    def __init__(self, forest: Forest) -> None:
        self._rows = forest.rows
        self._texts = forest.texts
        # Stack of open block elements as (tag name, node index, label, is_hidden).
        self._open = [("", len(self._rows), 0, False)]
        self._open_names = Counter()
        self._rows.append([0, len(self._rows), 0, KIND_IDS["box"], 0, 0, 0, 0, 0])
        self._run: list[str] = []
        self._in_link, self._link_chars = False, 0
        # Tag name of the enclosing hidden inline element, repeated once per nesting level of that tag.
        self._hiding: list[str] = []
        self._never_closed: set[str] = set()

    def parse(self, html: str) -> None:
        html = _OVERLONG_CHAR_REF_RE.sub("\N{REPLACEMENT CHARACTER}", html)
        pos = int(html.startswith("\N{BYTE ORDER MARK}"))
        while tag := _MARKUP_RE.search(html, pos):
            if tag.start() > pos:
                self._add_text(html[pos : tag.start()])
            pos = tag.end()
            closing, name, attributes = tag.groups()
            if name is None:
                continue
            name = name.lower()
            if name in _KIND_ID_BY_TAG or "-" in name:
                self._end_run()
                if closing:
                    self._close(name)
                else:
                    self._begin(name, attributes)
            elif name in LINE_BREAK_ELEMENTS:
                self._end_run()
            elif name in SKIPPED_ELEMENTS:
                pos = (
                    pos
                    if closing or attributes.endswith("/")
                    else self._after(name, html, pos)
                )
            else:
                self._inline(name, attributes, bool(closing))
        self._add_text(html[pos:])
        self._end_run()
        while self._open:
            self._pop()

    def _add_text(self, raw_text: str) -> None:
        if not self._hiding:
            self._run.append(unescape(raw_text))
            if self._in_link:
                self._link_chars += len(self._run[-1].strip())

    def _end_run(self) -> None:
        if self._run:
            text = " ".join("".join(self._run).split())
            _, parent, label, is_hidden = self._open[-1]
            if text and not is_hidden:
                node = len(self._rows)
                counts = (
                    len(text),
                    min(self._link_chars, len(text)),
                    text.count(".") + text.count(","),
                )
                self._rows.append(
                    [
                        node + 1,
                        parent,
                        len(self._open),
                        KIND_IDS["text"],
                        0,
                        label,
                        *counts,
                    ]
                )
                self._texts[node] = text
            self._run, self._link_chars = [], 0

    def _begin(self, name: str, attributes: str) -> None:
        while (
            current_tag := self._open[-1][0]
        ) in _INLINE_CONTAINER_TAGS or current_tag in IMPLIED_END_TAGS.get(name, ()):
            self._pop()
        _, parent, label, is_hidden = self._open[-1]
        hints = 0
        if attributes:
            parsed_attrs = _parse_attributes(attributes)
            hint_text = " ".join(
                parsed_attrs.get(key, "") for key in ("class", "id", "role", "itemprop")
            )
            for word in _NAME_WORD_RE.findall(hint_text):
                hints |= _HINT_FLAG_BY_WORD.get(word.lower(), 0)
            label = (
                int(parsed_attrs[LABEL_ATTRIBUTE] != "0")
                if LABEL_ATTRIBUTE in parsed_attrs
                else label
            )
            is_hidden = is_hidden or _is_hidden(parsed_attrs)
        self._rows.append(
            [
                0,
                parent,
                len(self._open),
                _KIND_ID_BY_TAG.get(name, KIND_IDS["box"]),
                hints,
                label,
                0,
                0,
                0,
            ]
        )
        self._open.append((name, len(self._rows) - 1, label, is_hidden))
        self._open_names[name] += 1

    def _close(self, name: str) -> None:
        if self._open_names[name]:
            while self._pop() != name:
                pass

    def _pop(self) -> str:
        name, node, _, _ = self._open.pop()
        self._open_names[name] -= 1
        self._rows[node][0] = len(self._rows)
        # Unclosed inline elements end with their enclosing block.
        self._in_link, self._hiding = False, []
        return name

    def _inline(self, name: str, attributes: str, closing: bool) -> None:
        if name == "a":
            self._in_link = not closing and "href" in attributes.lower()
        if self._hiding:
            if name == self._hiding[0] and closing:
                self._hiding.pop()
            elif name == self._hiding[0]:
                self._hiding.append(name)
        elif (
            "hidden" in attributes or "none" in attributes
        ) and name not in VOID_ELEMENTS | {"html", "body"}:
            self._hiding = [name] if _is_hidden(_parse_attributes(attributes)) else []

    def _after(self, name: str, html: str, pos: int) -> int:
        """Return the position at which to resume parsing after the start tag of a skipped element."""
        if name not in self._never_closed and (
            end_tag := _END_TAG_PATTERNS[name].search(html, pos)
        ):
            return end_tag.end()
        self._never_closed.add(name)
        return len(html) if name in RAW_TEXT_ELEMENTS else pos


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_RE.findall(attributes)
    }


def _is_hidden(parsed_attrs: dict[str, str]) -> bool:
    return "hidden" in parsed_attrs or bool(
        _HIDDEN_STYLE_RE.search(parsed_attrs.get("style", ""))
    )
