"""Parse a web page into text runs and element subtrees, and extract its main text without template boilerplate."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Container, Iterable
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from itertools import accumulate, compress
from typing import NamedTuple

import xxhash

# Matches a comment, a raw text element, a tag (slash, name and attributes in groups 2 to 4), or a declaration.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|textarea|title)(?=[\s>])(?![^>]*/>).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?
           | [!?][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_TITLE = re.compile(r"<title[^<>]*>([^<]*)", re.IGNORECASE)
_SELF_CLOSING = (" /", '"/', "'/")

# HTML tags grouped by their role in text extraction.
_BLOCK_TAGS = frozenset(
    "address article blockquote caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "header hgroup legend li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form menu nav select".split())
_INVISIBLE_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template textarea title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_PROSE_TAGS = frozenset("p h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open elements it implicitly closes, whose end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
# Keywords in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice popup promo "
    "related share sidebar social sponsor sponsored subscribe widget".split()
)
# Alongside one of these, a boilerplate keyword may describe the article itself or a wrapper around it.
_CONTENT_WORDS = frozenset(
    "article content entry layout main page post story wrap wrapper".split()
)
_COMMENT_WORDS = frozenset(("comment", "comments"))
# Names such as "has-sidebar" or "tag-social" describe the article, so they yield no keywords.
_ATTRIBUTE_WORD = re.compile(
    r"(?<!\S)(?:has|no|with|tag|category)[-_]\S*|([A-Z]?[a-z]+|[A-Z]+)"
)
# A menu has high link density and no more non-link text than a short caption.
_MENU_LINK_DENSITY = 0.8
_CAPTION_SIZE = 40
# Per-character score multipliers for each signal, used to rank candidate content regions.
_UNDER_HEADLINE = 4
_MARKED_AS_CONTENT = 2
_MARKED_AS_FURNITURE = 1 / 16


@dataclass(slots=True, eq=False)
class _Region:
    """An article or boilerplate region, excluding nested regions of the same kind."""

    outer: _Region | None
    role: str | None


class _TextContext(NamedTuple):
    """The boilerplate region (``furniture``), ``article`` and other elements that enclose a text run."""

    furniture: _Region | None = None
    article: _Region | None = None
    in_main: bool = False
    in_headline: bool = False
    in_link: bool = False

    def inside(self, tag: str, role: str | None) -> _TextContext:
        boilerplate, article, in_main, in_headline, in_link = self
        if (
            role in ("furniture", "form", "wrapper")
            or role == "header"
            and not (article or in_main)
        ):
            boilerplate = _Region(boilerplate, role)
        article = _Region(article, role) if tag == "article" else article
        if role == "main":
            boilerplate, in_main = None, True
        return _TextContext(
            boilerplate,
            article,
            in_main,
            in_headline or tag == "h1",
            in_link or tag == "a",
        )


@dataclass(slots=True)
class Subtree:
    """An element spanning the text runs from ``first`` (inclusive) to ``end`` (exclusive).

    ``digest`` is a hash of its tags and text, and ``slot`` is a hash of the tags and classes on its DOM path.
    """

    tag: str
    role: str | None
    setting: _TextContext
    slot: int
    first: int
    parts: list[str]
    end: int = 0
    digest: int = 0


class Outline:
    """A parsed page. In malformed HTML, unclosed elements end with their parent and unmatched end tags are ignored."""

    def __init__(self, html: str | None):
        self.runs: list[str] = []
        self.subtrees: list[Subtree] = []
        self._settings: list[_TextContext] = []
        self._open = [Subtree("", None, _TextContext(), 0, 0, [])]
        self._open_tags = defaultdict(int)
        self._invisible, self._html = 0, html or ""
        tokens = iter(_MARKUP.split(self._html))
        self._add_text(unescape(next(tokens)))
        for _, is_end, tag, attributes, text in zip(*[tokens] * 5):
            if tag and not is_end:
                self._start(tag.lower(), attributes)
            if tag and (
                is_end or attributes.endswith(_SELF_CLOSING) or attributes == "/"
            ):
                self._end(tag.lower())
            if text:
                self._add_text(unescape(text))
        while len(self._open) > 1:
            self._close()

    def main_text(
        self, template_digests: Container[int] = (), fixed_digests: Container[int] = ()
    ) -> str:
        """Extract the page's main text, removing subtrees whose digest is in ``template_digests``.

        Articles quote each other, so inside an ``<article>`` only subtrees in ``fixed_digests`` are removed. Markup
        heuristics then catch non-recurring boilerplate, but the amount of text takes precedence: a boilerplate region
        is kept if it holds the most non-recurring text, and ``<article>`` elements are used as the page's content only
        if they outscore the rest of it.
        """
        sizes = [len(run.strip()) for run in self.runs]
        recurring = self._covered(self._among(template_digests))
        excluded = self._covered([*self._among(fixed_digests), *self._menus(sizes)])
        weights = Counter()
        for i, ctx in enumerate(self._settings):
            excluded[i] = excluded[i] or recurring[i] and not ctx.article
            if sizes[i] and not excluded[i]:
                weights[ctx] += 1 if recurring[i] else sizes[i]
        content = _select_main_content(_drop_boilerplate(weights))
        mask = (
            not size or ctx in content and not skip
            for size, ctx, skip in zip(sizes, self._settings, excluded)
        )
        return " ".join("".join(compress(self.runs, mask)).split())

    def identity(self) -> str:
        """Return the story's deduplication key: the page title if it starts with the headline, else the main text."""
        mask = (
            ctx.in_headline and ctx.article and not ctx.furniture
            for ctx in self._settings
        )
        headline = " ".join("".join(compress(self.runs, mask)).split())
        title = _TITLE.search(self._html)
        title_matches = (
            headline
            and title
            and " ".join(unescape(title[1]).split()).startswith(headline)
        )
        return title[1] if title_matches else self.main_text()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            self._add_text(" " if tag in ("br", "hr") else "")
        elif tag not in ("html", "head", "body"):
            if (
                tag in _BLOCK_TAGS
                or tag in _BOILERPLATE_TAGS
                and tag not in ("button", "select")
            ):
                if not self._invisible:
                    self._end("p")
                while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                    self._close()
            (role, signature), parent = (
                _describe_element(tag, attributes),
                self._open[-1],
            )
            ctx = (
                parent.setting.inside(tag, role)
                if role or tag in ("a", "article", "h1")
                else parent.setting
            )
            # Inline elements do not form their own subtree; their text is appended to the enclosing block.
            parts = [] if role or tag in _BLOCK_TAGS else parent.parts
            path_hash = xxhash.xxh32_intdigest(signature, parent.slot) >> 1
            self._open.append(Subtree(tag, role, ctx, path_hash, len(self.runs), parts))
            self._open_tags[tag] += 1
            self._invisible += role == "invisible"

    def _end(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close() != tag:
                pass
        elif tag == "p":
            self._add_text(" ")

    def _add_text(self, text: str) -> None:
        if not self._invisible:
            self.runs.append(text)
            self._settings.append(self._open[-1].setting)
            self._open[-1].parts.append(text)

    def _close(self) -> str:
        tree = self._open.pop()
        self._open_tags[tree.tag] -= 1
        self._invisible -= tree.role == "invisible"
        if tree.parts is not self._open[-1].parts and (
            content := " ".join("".join(tree.parts).split())
        ):
            tree.end = len(self.runs)
            tree.digest = (
                xxhash.xxh3_64_intdigest(
                    f"<{tree.tag}>{content}".encode(errors="replace")
                )
                >> 1
            )
            self.subtrees.append(tree)
            self._open[-1].parts.append(f"<{tree.digest}>")
        if tree.tag in _BLOCK_TAGS or tree.tag == "form":
            self._add_text(" ")
        return tree.tag

    def _among(self, digests: Container[int]) -> Iterable[Subtree]:
        return (tree for tree in self.subtrees if tree.digest in digests)

    def _menus(self, sizes: list[int]) -> Iterable[Subtree]:
        link_sums = [
            0,
            *accumulate(size * ctx.in_link for size, ctx in zip(sizes, self._settings)),
        ]
        article_counts = [
            0,
            *accumulate(ctx.article is not None for ctx in self._settings),
        ]
        totals = [0, *accumulate(sizes)]
        for tree in self.subtrees:
            if (
                tree.tag not in _PROSE_TAGS
                and article_counts[tree.end] == article_counts[tree.first]
            ):
                link_size, size = (
                    link_sums[tree.end] - link_sums[tree.first],
                    totals[tree.end] - totals[tree.first],
                )
                if (
                    link_size >= _MENU_LINK_DENSITY * size
                    and size - link_size < _CAPTION_SIZE
                ):
                    yield tree

    def _covered(self, trees: Iterable[Subtree]) -> list[int]:
        """Count how many of ``trees`` contain each text run."""
        deltas = [0] * (len(self.runs) + 1)
        for tree in trees:
            deltas[tree.first] += 1
            deltas[tree.end] -= 1
        return list(accumulate(deltas))


def _content_score(weights: dict[_TextContext, int]) -> float:
    """Score how likely a page region is to be the main content."""
    score = sum(
        size * (_MARKED_AS_CONTENT if ctx.article or ctx.in_main else 1)
        for ctx, size in weights.items()
    )
    return score * (_UNDER_HEADLINE if _has_headline(weights) else 1)


def _has_headline(contexts: Iterable[_TextContext]) -> bool:
    return any(ctx.in_headline for ctx in contexts)


def _drop_boilerplate(weights: dict[_TextContext, int]) -> dict[_TextContext, int]:
    """Drop all boilerplate regions except the page's highest-scoring region and its ancestors."""
    weights_by_region = defaultdict(dict)
    for ctx, size in weights.items():
        weights_by_region[ctx.furniture][ctx] = size

    def score_region(region: _Region | None) -> float:
        sizes = weights_by_region[region]
        if region is None or region.role == "wrapper" and _has_headline(sizes):
            return _content_score(sizes)
        has_titled_body = _has_headline(sizes) and not all(
            ctx.in_headline for ctx in sizes
        )
        return (
            _content_score(sizes)
            * _MARKED_AS_FURNITURE
            * (has_titled_body or region.role in ("form", "wrapper"))
        )

    retained_regions, region = {None}, max([None, *weights_by_region], key=score_region)
    while region:
        retained_regions.add(region)
        region = region.outer
    return {
        ctx: size for ctx, size in weights.items() if ctx.furniture in retained_regions
    }


def _select_main_content(weights: dict[_TextContext, int]) -> dict[_TextContext, int]:
    """Select the articles, excluding teasers and replies, or the non-article text if it scores higher.

    An article with a headline is always kept, as is a headline in ``<main>`` when no article has one.
    """
    titled = {ctx.article for ctx in weights if ctx.in_headline} - {None}
    with_body = {ctx.article for ctx in weights if not ctx.in_headline} - {None}
    has_main = any(ctx.in_main for ctx in weights)

    def is_main_article(article: _Region) -> bool:
        if article.outer:
            return article in titled or article.outer not in with_body
        return article in titled or not titled

    articles, non_articles = {}, {}
    for ctx, size in weights.items():
        if ctx.in_main or not has_main or ctx.article in titled:
            if ctx.article is None:
                non_articles[ctx] = size
            elif is_main_article(ctx.article):
                articles[ctx] = size
    if _content_score(non_articles) > _content_score(articles):
        return non_articles | articles if titled else non_articles
    return (
        non_articles | articles
        if has_main and _has_headline(non_articles) and not titled
        else articles
    )


@lru_cache(maxsize=1024)
def _describe_element(tag: str, written: str) -> tuple[str | None, bytes]:
    """Return an element's role and a signature built from its tag and its class, role and id keywords.

    ``written`` is the raw attribute string. Ids on prose tags are ignored, since a heading's id only repeats its text.
    """
    attributes = {
        name.lower(): value.strip("'\"") for name, value in _ATTRIBUTE.findall(written)
    }
    names = ("class", "role") if tag in _PROSE_TAGS else ("class", "role", "id")
    keywords = [
        word.lower()
        for name in names
        for word in _ATTRIBUTE_WORD.findall(attributes.get(name, ""))
        if word
    ]
    return _infer_role(tag, attributes, keywords), " ".join([tag, *keywords]).encode(
        errors="replace"
    )


def _infer_role(tag: str, attributes: dict[str, str], words: list[str]) -> str | None:
    if (
        tag in _INVISIBLE_TAGS
        or "hidden" in attributes
        or "display:none" in attributes.get("style", "").replace(" ", "")
    ):
        return "invisible"
    if tag == "main" or attributes.get("role") == "main":
        return "main"
    if tag in _BOILERPLATE_TAGS:
        return "form" if tag == "form" else "furniture"
    may_be_content = (
        tag == "article" or not _CONTENT_WORDS.isdisjoint(words)
    ) and _COMMENT_WORDS.isdisjoint(words)
    if not _BOILERPLATE_WORDS.isdisjoint(words):
        return "wrapper" if may_be_content else "furniture"
    return "header" if tag == "header" or "header" in words else None
