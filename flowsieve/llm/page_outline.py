"""Parse an HTML page into a tree of containers and their text blocks, with browser-style error recovery."""

import re
from dataclasses import dataclass, field
from html import unescape

from flowsieve.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_TOKEN = re.compile(
    r"""(?P<text>[^<]+)
    | <!--.*?(?:-->|\Z) | <[!?][^>]*>?
    | <(?P<raw>script|style|title|textarea|noscript|iframe|template|svg|select|audio|video|canvas)(?=[\s>])[^>]*(?<!/)>
      .*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*"[^"]*+"|=\s*'[^']*+'|=)*+)>?
    | (?P<stray><)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# HTML tags grouped by layout role. All other tags, such as b or span, are treated as inline.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre tbody th thead tr".split()
)
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS.union(
    "address article center details div dl fieldset figure main ol section table td ul".split()
)
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "a": {"a"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright dialog footer masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply search share sidebar signup social sponsor sponsored subscribe
    toolbar widget""".split()
)


@dataclass
class Container:
    """An element that groups text. ``step`` is its path segment in the tree; ``style`` lists its children's labels."""

    parent: int
    step: str
    furniture: bool = False
    article: bool = False
    style: list[str] = field(default_factory=list)
    unnamed_children: int = 0


@dataclass
class TextBlock:
    """A block of whitespace-normalized text and the number of its characters that are inside links."""

    branch: int
    text: str
    link_chars: int
    headline: bool


class Outline:
    """A parsed page: its containers (``branches``), parents first, and its text ``blocks`` in document order."""

    def __init__(self, html: str):
        self.branches = [Container(-1, "")]
        self.blocks = []
        # Stack of open elements, each as (tag, container index, in_link, in_headline, hidden).
        self._open = [("", 0, False, False, False)]
        self._open_tags = {}
        self._run, self._link_chars = [], 0
        for token in _TOKEN.finditer(html):
            if text := token["text"] or token["stray"]:
                self._add_text(unescape(text))
            elif token["closing"]:
                self._end(token["tag"].lower())
            elif token["tag"]:
                self._start(token["tag"].lower(), token["attributes"])
        self._end_block()
        # Add the unnamed sibling count so "2 of 3" differs from "2 of 4": an optional banner can shift positions.
        for container in self.branches:
            if ":" in container.step:
                container.step += (
                    f" of {self.branches[container.parent].unnamed_children}"
                )

    def _add_text(self, text: str) -> None:
        _, _, in_link, _, hidden = self._open[-1]
        if not hidden:
            self._run.append(text)
            self._link_chars += len(text) * in_link

    def _start(self, tag: str, raw_attributes: str) -> None:
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or (raw_attributes.endswith("/") and tag != "a")
        ):
            self._run.append(" " * (tag in ("br", "hr")))
            return
        is_block = tag in _PROSE_TAGS or tag in _CONTAINER_TAGS
        if is_block:
            self._end_block()
            if tag != "button":
                self._end("p")
        while self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
            self._end(self._open[-1][0])

        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attributes)
        }
        names = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        words = [word.lower() for word in _NAME_WORD.findall(names)]
        is_article_header = tag == "header" and self._open_tags.get("article")
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS and not is_article_header
        ) or not _BOILERPLATE_WORDS.isdisjoint(words)
        parent_tag, container_index, in_link, in_headline, hidden = self._open[-1]
        if is_block:
            container_index = self._enter(container_index, tag, words, is_boilerplate)
        # Within a sentence, a class such as "comment" or "alert" indicates styling rather than boilerplate.
        hidden = (
            hidden
            or (is_boilerplate and not is_block and parent_tag in _CONTAINER_TAGS)
            or _is_hidden(attributes)
        )
        self._open.append(
            (
                tag,
                container_index,
                in_link or "href" in attributes,
                in_headline or tag == "h1",
                hidden,
            )
        )
        self._open_tags[tag] = self._open_tags.get(tag, 0) + 1

    def _enter(
        self, parent_index: int, tag: str, words: list[str], is_boilerplate: bool
    ) -> int:
        """Return a block element's container index. Plain prose reuses its parent's, so articles are scored whole."""
        parent = self.branches[parent_index]
        label = ".".join([tag, *words])
        parent.style.append(label)
        if tag in _PROSE_TAGS and not words:
            return parent_index
        parent.unnamed_children += not words
        segment = label if words else f"{tag}:{parent.unnamed_children}"
        is_article = tag in ("article", "main") or words in (
            ["main"],
            ["article"],
            ["article", "body"],
        )
        self.branches.append(
            Container(
                parent_index,
                segment,
                is_boilerplate and not is_article or "comment" in words,
                is_article,
            )
        )
        return len(self.branches) - 1

    def _end(self, tag: str) -> None:
        is_block = tag in _PROSE_TAGS or tag in _CONTAINER_TAGS
        if is_block:
            self._end_block()
        while self._open_tags.get(tag):
            innermost = self._open[-1][0]
            if not is_block and (
                innermost in _PROSE_TAGS or innermost in _CONTAINER_TAGS
            ):
                return
            self._open_tags[self._open.pop()[0]] -= 1
            if innermost == tag:
                return

    def _end_block(self) -> None:
        if text := " ".join("".join(self._run).split()):
            _, container_index, _, in_headline, _ = self._open[-1]
            self.blocks.append(
                TextBlock(
                    container_index, text, min(self._link_chars, len(text)), in_headline
                )
            )
        self._run, self._link_chars = [], 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    invisible = "style" in attributes and _INVISIBLE_STYLE.search(attributes["style"])
    return (
        bool(invisible)
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )
