"""Split a web page into text blocks, each with its root-to-leaf tag path.

The parser tolerates unclosed, misnested and truncated tags, and runs in linear time on any input.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from html import unescape
from string import digits

# HTML element categories.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BLOCK_TAGS = HEADING_TAGS | set(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_RENDERED_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
OPTIONAL_TAGS = {"html", "head", "body"}
CONTAINER_TAGS = {"article", "div", "ol", "section", "td", "ul"}
# Open elements that a start tag implicitly closes, as long as each is the innermost block.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class name tokens that indicate boilerplate around an article.
BOILERPLATE_TAGS = set(
    "aside button dialog footer form menu nav select svg template".split()
)
BOILERPLATE_ROLES = set(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search""".split()
)
BOILERPLATE_WORDS = set(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments consent cookie cookies footer masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies reply share sharing sidebar signup social sponsor
    sponsored subscribe toolbar topbar""".split()
)
# Headings that introduce comments, related content or ads.
BOILERPLATE_HEADING = re.compile(
    r"""(?: (?:\d+\s+|readers?'?\s+)?(?:comments|replies) | \d+\s+(?:comment|reply|responses?)
          | leave\s+a\s+(?:comment|reply) | related\s+(?:articles|posts|stories) | advertisement
        ) (?:\s*\(\d+\))? :?""",
    re.IGNORECASE | re.VERBOSE,
)
ARTICLE_WORDS = {"article", "content", "entry", "post", "story"}
# Class names such as `has-sidebar` or `tag-cookies` describe the page, not the element itself.
MODIFIER_WORDS = {"category", "has", "no", "tag", "with"}

MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z)) | [!?][^>]*+>?
           | (/?)([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?)? )*+) >? )""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
FIRST_CHILD = re.compile(r"\s*+<([a-zA-Z][a-zA-Z0-9]*+)[^<>]*+>([^<]*+)")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python's int() rejects thousands of digits, and eight digits already exceed the Unicode range.
LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class TagPath:
    """A path of block elements from the root, each identified by its tag and classes.

    Only articles and block containers with no class or id are also distinguished by `position`.
    """

    parent: TagPath | None
    tag: str
    classes: tuple[str, ...] = ()
    furniture: bool = False
    position: int = 0
    in_article: bool = False
    in_main: bool = False
    blocks: list[str] = field(default_factory=list)

    @cached_property
    def words(self) -> set[str]:
        return _words(self.classes)

    def ancestors(self) -> Iterator[TagPath]:
        path = self
        while path := path.parent:
            yield path


@dataclass(frozen=True)
class _Element:
    tag: str
    path: TagPath
    is_link: bool = False
    is_muted: bool = False


class Page:
    """A parsed page: its `paths` (parents first) and its (path, text) `blocks` in document order.

    A block that is mostly link text gets an extra `a` segment appended to its path.
    """

    def __init__(self, html: str):
        root = TagPath(None, "")
        self.paths = [root]
        self.blocks: list[tuple[TagPath, str]] = []
        self._known: dict[tuple, TagPath] = {}
        self._stack = [_Element("", root)]
        self._open: Counter[str] = Counter()
        self._pending: list[str] = []
        self._link_chars = 0
        html = LONG_CHAR_REFERENCE.sub(r"&#\1", html)
        for text, is_end_tag, tag, attributes, end_offset in _tokenize(html):
            self._add_text(text + " " if tag == "br" else text)
            if tag in BLOCK_TAGS:
                self._end_block()
            if is_end_tag:
                self._close(tag)
            elif tag and tag not in OPTIONAL_TAGS:
                first_child = (
                    FIRST_CHILD.match(html, end_offset)
                    if tag in CONTAINER_TAGS
                    else None
                )
                self._start(tag, attributes, end_offset, first_child)
        self._end_block()

    def _add_text(self, text: str) -> None:
        element = self._stack[-1]
        if text and not element.is_muted:
            self._pending.append(unescape(text))
            self._link_chars += element.is_link * len(self._pending[-1].strip())

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pending).split()):
            path = self._stack[-1].path
            if 2 * self._link_chars > len(text):
                path = self._extend(path, "a", (), False, 0)
            path.blocks.append(text)
            self.blocks.append((path, text))
        self._pending, self._link_chars = [], 0

    def _start(
        self, tag: str, attributes: str, position: int, first_child: re.Match | None
    ) -> None:
        if tag in BLOCK_TAGS:
            while (
                open_tag := self._stack[-1].path.tag
            ) == "p" or open_tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close(open_tag)
        if (
            tag in VOID_TAGS
            or attributes == "/"
            or attributes.endswith(('"/', "'/", " /"))
        ):
            return
        parent = self._stack[-1]
        effective_tag, classes, is_boilerplate = _classify_element(
            tag, attributes, parent.path
        )
        if tag in BLOCK_TAGS:
            child_tag = first_child[1].lower() if first_child else ""
            if (
                child_tag in HEADING_TAGS
                and child_tag != "h1"
                and effective_tag != "article"
            ):
                is_boilerplate = (
                    is_boilerplate
                    or BOILERPLATE_HEADING.fullmatch(first_child[2].strip()) is not None
                )
            use_position = (
                effective_tag == "article" or child_tag in BLOCK_TAGS and not classes
            )
            path = self._extend(
                parent.path,
                effective_tag,
                classes,
                is_boilerplate,
                position * use_position,
            )
            skip_text = False
        else:
            # Inside code, a class such as `comment` is only syntax highlighting.
            path = parent.path
            skip_text = is_boilerplate and not (self._open["pre"] or self._open["code"])
        is_link = parent.is_link or tag == "a" and "href" in attributes.lower()
        self._stack.append(_Element(tag, path, is_link, parent.is_muted or skip_text))
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        remaining = self._open[tag] - 1
        while self._open[tag] > max(remaining, 0):
            if self._stack[-1].tag in BLOCK_TAGS:
                self._end_block()
            self._open[self._stack.pop().tag] -= 1

    def _extend(
        self,
        parent: TagPath,
        tag: str,
        classes: tuple,
        is_boilerplate: bool,
        position: int,
    ) -> TagPath:
        key = (parent, tag, classes, is_boilerplate, position)
        if key not in self._known:
            landmarks = (
                parent.in_article or tag == "article",
                parent.in_main or tag == "main",
            )
            self._known[key] = TagPath(*key, *landmarks)
            self.paths.append(self._known[key])
        return self._known[key]


def _tokenize(html: str) -> Iterator[tuple[str, bool, str, str, int]]:
    """Yield each text run with the next tag as (text, is end tag, name, attributes, end offset)."""
    offset = 0
    while match := MARKUP.search(html, offset):
        slash, tag, attributes = match.groups("")
        text = html[offset : match.start()]
        tag = tag.lower()
        offset = match.end()
        if tag in NON_RENDERED_TAGS and not slash:
            if not attributes.endswith("/"):
                offset = (
                    re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
                    .search(html, offset)
                    .start()
                )
            tag = ""
        yield text, bool(slash), tag, attributes, offset
    yield html[offset:], False, "", "", len(html)


def _words(class_names: tuple[str, ...]) -> set[str]:
    """Split class names into lowercase words, skipping names that contain a modifier word."""
    tokenized = (
        [word.lower() for word in NAME_WORD.findall(name)] for name in class_names
    )
    return {
        word
        for words in tokenized
        if MODIFIER_WORDS.isdisjoint(words)
        for word in words
    }


def _classify_element(
    tag: str, attributes: str, parent: TagPath
) -> tuple[str, tuple[str, ...], bool]:
    """Return an element's effective tag, its class names and id, and whether it is boilerplate."""
    attrs = {
        name.lower(): "".join(value) for name, *value in ATTRIBUTE.findall(attributes)
    }
    role = attrs.get("role", "").lower()
    # Heading and paragraph ids tend to repeat their text, and other ids often end in a counter.
    element_id = (
        "" if tag in HEADING_TAGS or tag == "p" else attrs.get("id", "").rstrip(digits)
    )
    names = tuple(sorted(f"{attrs.get('class', '')} {element_id}".split()))
    words = _words(names)
    is_page_header = (tag == "header" or "header" in words) and not (
        parent.in_article or parent.in_main or ARTICLE_WORDS & (words | parent.words)
    )
    is_boilerplate = (
        tag in BOILERPLATE_TAGS
        or is_page_header
        # Treat a nested article as a comment on the enclosing article.
        or tag == "article"
        and parent.in_article
        or not BOILERPLATE_WORDS.isdisjoint(words)
        or role in BOILERPLATE_ROLES
        or "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or HIDDEN_STYLE.search(attrs.get("style", "")) is not None
    )
    is_landmark = role in ("article", "main") and tag in ("div", "section")
    return role if is_landmark else tag, names, is_boilerplate
