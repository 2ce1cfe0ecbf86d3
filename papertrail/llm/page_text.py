"""The main text of web pages, found by comparing the pages of a site.

Every page is parsed into blocks of text, and the elements around them, known by
their tags and classes, form one style tree for all pages of a host. An element that
looks alike on page after page belongs to the frame of the site, one whose content
changes with the page to the articles. Its importance is the entropy of its content
over the distinct pages that have it, as a share of the most that they allow. With
few pages it stays near 1, and longer so inside ``article`` and ``main`` elements.

Headings are weighed with the element around them, and so is all running text of
``article`` and ``main`` elements: a heading that every recipe has stays with it.
Elements whose tag or name says that they are menus, notices, comments and the like
have no importance, unless they hold nearly all text of their pages. What they say
doesn't reach into an ``article`` or ``main`` element inside them, but for readers'
comments, which are often articles themselves.
"""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertrail.llm.storage import small, written

# Elements whose content is no text of the page.
_UNSEEN = {"head", "script", "style", "template", "noscript", "iframe", "svg", "object", "canvas", "title"}
# Elements around the main text.
_FRAME = {"nav", "aside", "footer", "form", "button", "select", "textarea", "dialog", "menu"}
# Words in a class, ID or role that mark such elements, or what lies beside the main text in them.
_FRAME_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie", "cookies",
    "consent", "disqus", "footer", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination",
    "popup", "promo", "related", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
# What may stand beside them in a name such as share-buttons or related-posts. Inside an
# article, a name with any other word, such as share-price, is taken for one of its parts.
_FRAME_PARTS = {
    "area", "articles", "author", "bar", "block", "body", "bottom", "box", "button", "buttons", "card", "container", "content", "form", "icons",
    "inline", "inner", "item", "items", "left", "link", "links", "list", "media", "page", "post", "posts", "right", "section", "slot", "stories",
    "text", "title", "tools", "top", "unit", "wrap", "wrapper",
}
# Readers' comments are often articles themselves, or hold some.
_COMMENTS = {"comment", "comments", "commentlist", "disqus"}
# Names that only say whether a page has comments.
_COMMENTS_STATE = {"closed", "disabled", "enabled", "has", "no", "off", "on", "open", "with", "without"}
_MAIN = {"article", "main"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6", "th", "dt", "caption", "legend", "summary"}
# Parts of running text.
_TEXT = {
    "p", "ul", "ol", "li", "dl", "dd", "table", "thead", "tbody", "tfoot", "tr", "td", "blockquote", "pre", "figure", "figcaption", "address",
}
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# What a start tag ends, if it is open and no element of the second set lies between.
_ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}), "option": ({"option"}, {"select"}),
}


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _words(name: str) -> set[str]:
    return set(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower()))


@dataclass
class Element:
    """All elements of a page that have the same tags and classes around them."""

    place: int
    around: "Element | None" = None
    main: bool = False
    # The element that marks this one as part of the frame, and whether it could be a mere wrapper.
    frame: "Element | None" = None
    doubtful: bool = False
    comments: bool = False
    holds_text: bool = False
    content: int = 0
    chars: int = 0


class PageBlocks(HTMLParser):
    """Collects the elements of a page, outer ones first, and its blocks of text, each with its element."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = {0: Element(0)}
        self.open: list[tuple[str, Element, bool]] = [("", self.elements[0], False)]
        self.blocks: list[tuple[Element, str]] = []
        self.text: list[str] = []

    def flush(self) -> None:
        if text := " ".join("".join(self.text).split()):
            element = self.open[-1][1]
            element.holds_text = True
            element.content += _hash(text)
            element.chars += len(text)
            self.blocks.append((element, text))
        self.text = []

    def _end(self, tags: set[str], within: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                self.flush()
                del self.open[i:]
                return
            if self.open[i][0] in within:
                return

    def _element(self, tag: str, attrs: list[tuple[str, str | None]]) -> Element:
        around = self.open[-1][1]
        if tag in _HEADINGS:
            return around
        by_tag = tag in _FRAME or (tag == "header" and not around.main)
        names = [w for k, v in attrs if k in ("class", "id", "role") for n in (v or "").split() if (w := _words(n))]
        comments = any(w & _COMMENTS and not w & _COMMENTS_STATE for w in names)
        by_name = tag not in ("html", "body") and any(
            comments if tag in _MAIN else w & _FRAME_WORDS and (not around.main or w <= _FRAME_WORDS | _FRAME_PARTS) for w in names
        )
        if around.main and tag in _TEXT and not by_name:
            return around
        kind = next((v for k, v in attrs if k == "class" and v), "")
        place = _hash(f"{around.place}/{tag}.{'.'.join(sorted(kind.split()))}.{by_name}")
        if place not in self.elements:
            new = self.elements[place] = Element(place, around, around.main or tag in _MAIN)
            new.frame = None if tag in _MAIN and not (around.frame and around.frame.comments) else around.frame
            if (by_tag or by_name) and (new.frame is None or new.frame.doubtful):
                new.frame, new.doubtful, new.comments = new, not by_tag or tag == "form", comments
        return self.elements[place]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
            return
        if tag not in _INLINE:
            self.flush()
            if tag in _ENDS:
                self._end(*_ENDS[tag])
            else:
                self._end({"p"}, {"div", "td", "th", "li", "section", "article", "button"})
        if tag in _EMPTY:
            return
        element = self.open[-1][1] if tag in _INLINE else self._element(tag, attrs)
        self.open.append((tag, element, self.open[-1][2] or tag in _UNSEEN))

    def handle_endtag(self, tag: str) -> None:
        if tag in _INLINE:
            if self.open[-1][0] == tag:
                self.open.pop()
            return
        self._end({tag}, set())
        self.flush()

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.text.append(data)


def parse_page(html: str) -> dict:
    """A page's blocks, its elements with a hash and the length of all text in them, and a hash of its main text."""
    parser = PageBlocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    elements = list(parser.elements.values())
    for e in reversed(elements[1:]):
        e.around.content += e.content
        e.around.chars += e.chars
    likely = [t for e, t in parser.blocks if e.main and not e.frame] or [t for e, t in parser.blocks if not e.frame]
    return {
        "page": _hash("\n".join(likely or [t for _, t in parser.blocks])),
        "chars": elements[0].chars,
        "elements": [
            {"place": e.place, "content": e.content % (1 << 63), "chars": e.chars, "main": e.main, "doubtful": e.doubtful}
            for e in elements if e.chars and (e.holds_text or e.doubtful)
        ],
        "blocks": [{"place": e.place, "frame": e.frame and e.frame.place, "main": e.main, "text": t} for e, t in parser.blocks],
    }


_PARSED = pa.struct([
    ("page", pa.int64()), ("chars", pa.int64()),
    ("elements", pa.list_(pa.struct([("place", pa.int64()), ("content", pa.int64()), ("chars", pa.int64()), ("main", pa.bool_()), ("doubtful", pa.bool_())]))),
    ("blocks", pa.list_(pa.struct([("place", pa.int64()), ("frame", pa.int64()), ("main", pa.bool_()), ("text", pa.string())]))),
])


def extract(pages: DataFrame, least_importance: float = 0.2, wrapper_share: float = 0.8) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Blocks stand in page order, one on each line, with single blanks inside. Where
    ``article`` and ``main`` elements have at least half of the text that is left, only
    they count. An element named like a part of the frame is taken for a wrapper if it
    holds ``wrapper_share`` of the text of its pages. Null, empty and broken pages give
    what text they have, at worst an empty one; pages without a URL count as one site.
    Pages with the same main text count once in the comparison. Repeated rows are
    extracted each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                piece = batch.slice(at, 64)
                parsed = pa.array([parse_page(html or "") for html in piece["html"].to_pylist()], _PARSED)
                yield pa.RecordBatch.from_arrays([piece["page_id"], piece["url"], *parsed.flatten()], names=["page_id", "url", *_PARSED.names])

    kind = (
        "page_id bigint, url string, page bigint, chars bigint, "
        "elements array<struct<place:bigint,content:bigint,chars:bigint,main:boolean,doubtful:boolean>>, "
        "blocks array<struct<place:bigint,frame:bigint,main:boolean,text:string>>"
    )
    host = F.coalesce(F.regexp_extract(F.lower("url"), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit(""))
    parsed = written(pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html").mapInArrow(run, kind).withColumn("host", host), "page-blocks")

    # One row for each element of each distinct page, then for each of its contents.
    once = parsed.select("host", "page", F.col("chars").alias("all"), F.explode("elements").alias("e")).groupBy("host", "page", "e.place").agg(
        F.min(F.struct("e.content", "e.chars", "all", "e.main", "e.doubtful")).alias("e")
    )
    contents = once.groupBy("host", "place", "e.content", "e.main", "e.doubtful").agg(
        F.count("*").alias("count"), F.sum("e.chars").alias("chars"), F.sum("e.all").alias("all")
    )
    n = F.sum("count")
    tree = contents.groupBy("host", "place", "main", "doubtful").agg(
        n.alias("pages"), (F.log(n) - F.sum(F.col("count") * F.log("count")) / n).alias("entropy"), (F.sum("chars") / F.sum("all")).alias("share")
    )
    # Until other pages say more, an element counts as important; an article's part needs more of them.
    belief, others = F.when(F.col("main"), 1.0).otherwise(0.25), F.col("pages") - 1
    relative = F.when(others > 0, F.col("entropy") / F.log("pages")).otherwise(1.0)
    low = (belief + others * relative) / (belief + others) < least_importance
    wrapper = F.col("doubtful") & (F.col("share") >= wrapper_share)
    sites = tree.filter(low | wrapper).groupBy("host").agg(
        F.collect_list(F.when(low, F.col("place"))).alias("low"), F.collect_list(F.when(wrapper, F.col("place"))).alias("wrappers")
    )
    sites = written(sites, "page-frames")

    def listed(places: str, place: Column) -> Column:
        return F.array_contains(F.coalesce(places, F.array().cast("array<bigint>")), place)

    def length(blocks: Column) -> Column:
        return F.aggregate(blocks, F.lit(0), lambda n, b: n + F.char_length(b["text"]))

    left = F.filter("blocks", lambda b: ~listed("low", b["place"]) & (b["frame"].isNull() | listed("wrappers", b["frame"])))
    found = parsed.join(small(sites), "host", "left").select("page_id", "url", left.alias("left"))
    found = found.select("page_id", "url", "left", F.filter("left", lambda b: b["main"]).alias("main"))
    chosen = F.when((F.size("main") > 0) & (2 * length(F.col("main")) >= length(F.col("left"))), F.col("main")).otherwise(F.col("left"))
    return found.select("page_id", "url", F.array_join(F.transform(chosen, lambda b: b["text"]), "\n").alias("text"))
