"""Main text of web pages by wrapper induction.

Pages of one host share a template. All pages are parsed to blocks, and texts are aligned by their
place, the path of elements that leads to them. A text that nearly all different pages of a host
have in the same place belongs to its template; slots whose text varies hold what differs from
page to page. Slots in menus, adverts, comments and the like, known by their elements and
classes, vary as well but are no content. What remains is the page's text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.session import materialize

# Elements that never hold article text; everything up to their end is skipped unparsed.
_OPAQUE = "script|style|template|noscript|iframe|title|textarea|select|svg|object|canvas"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:{_OPAQUE})\b.*?(?:</(?:{_OPAQUE})\s*>|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|([^<]+|<)""",
    re.DOTALL | re.IGNORECASE,
)
_INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# A head holds no text and may lack its end tag, so its tags count as void.
_VOID = set("area base br col embed head hr img input link meta source track wbr".split())
_OUTSIDE = set("aside button dialog footer header menu nav".split())
# These and the names below can also mark a wrapper around the whole page.
_OUTSIDE_UNLESS_LARGE = {"fieldset", "form"}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_OUTSIDE_WORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu nav navbar navigation newsletter notice "
    "notices popup promo related replies share sharing sidebar social sponsored subscribe widget".split()
)
# Words that may stand beside these in one name, as in "site-header" or "comments-list".
_PLACE_WORDS = set(
    "area bar block bottom box button buttons container global google icons inner item items left link "
    "links list main outer page panel posts primary right secondary section site slot sub text top "
    "unit widgets wrap wrapper x".split()
)
_CONTENT = {"article", "body", "html", "main"}  # never outside themselves
_STORY = {"article", "main"}
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display:\s*none", re.IGNORECASE)
# An open element of the first kind ends where one of the second starts.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}}
_ENDS |= {"th": _ENDS["td"], "option": {"option"}}
_DEPTH = 200  # deeper nodes are siblings


@dataclass
class Named:
    """An element that looks like a menu, an advert or the like by its name, and what it holds."""

    length: int = 0
    pieces: int = 0
    holds_story: bool = False


@dataclass
class Node:
    """A block element; ``named`` are those around it, itself included."""

    tag: str
    outside: bool = False
    named: tuple[Named, ...] = ()


def outside_name(attributes: str) -> bool:
    """Whether a class, id or role is, as a whole, a name for something outside the content."""
    for found in _NAMES.findall(attributes):
        for name in "".join(found).lower().split():
            words = set(re.findall(r"[^\W\d_]+", name))
            if words & _OUTSIDE_WORDS and words <= _OUTSIDE_WORDS | _PLACE_WORDS:
                return True
    return False


def parse(page: str) -> list[tuple[str, str]]:
    """Path and text of all pieces of a page, in order, without menus, adverts and the like.

    A name alone doesn't exclude an element that holds most of the text, unless that is a single
    piece beside an article. An article's own header belongs to it.
    """
    stack = [(Node(""), "")]
    pieces: list[tuple[Node, str, str]] = []
    open_text: list[str] = []
    has_story = False

    def flush() -> None:
        text = "".join(open_text)
        open_text.clear()
        node, path = stack[-1]
        if node.outside:
            return
        text = " ".join((html.unescape(text) if "&" in text else text).split())
        if text:
            pieces.append((node, path, text))
            for named in node.named:
                named.length += len(text)
                named.pieces += 1

    for closing, tag, attributes, text in _TOKEN.findall(page):
        if text:
            open_text.append(text)
            continue
        if not tag:
            continue
        tag = tag.lower()
        outside = named = False
        if not closing and tag not in _CONTENT:
            outside = tag in _OUTSIDE or (
                ("hidden" in attributes or "none" in attributes) and bool(_HIDDEN.search(attributes))
            )
            named = tag in _OUTSIDE_UNLESS_LARGE or ("=" in attributes and outside_name(attributes))
            if tag == "header" and any(node.tag == "article" for node, _ in stack):
                outside = False
        marked = outside or named
        if tag in _INLINE and not marked and not any(node.tag == tag for node, _ in stack[-2:]):
            if tag == "br":
                open_text.append(" ")
            continue
        flush()
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0].tag == tag:
                    del stack[depth:]
                    break
            continue
        if tag in _VOID:
            continue
        if stack[-1][0].tag == "p" or tag in _ENDS.get(stack[-1][0].tag, ()):
            stack.pop()
        above, path = stack[-1]
        around = (*above.named, Named()) if named else above.named
        if tag in _STORY and not above.outside:
            has_story = True
            for holder in around:
                holder.holds_story = True
        if len(stack) < _DEPTH:
            stack.append((Node(tag, outside or above.outside, around), f"{path}/{tag}"))
    flush()
    total = sum(len(text) for _, _, text in pieces)

    def small(x: Named) -> bool:
        return 2 * x.length <= total or (x.pieces == 1 and has_story and not x.holds_story)

    return [(path, text) for node, path, text in pieces if not any(map(small, node.named))]


def text_key(path: str, text: str) -> int:
    """A signed 64-bit number for a text at its place in the page."""
    return _signed_hash(f"{path}\t{text}")


def _signed_hash(text: str) -> int:
    from xxhash import xxh64_intdigest

    found = xxh64_intdigest(text.encode("utf-8", "surrogatepass"))
    return found - (found >> 63 << 64)


def main_text(page: str, template: set[int]) -> str:
    """The page's content: one line for each block outside the template."""
    return "\n".join(
        text
        for path, text in parse(page)
        if not (template and text_key(path, text) in template)
    )


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents, keys = [], []
        for page in batch.column("html"):
            pieces = parse(page.as_py())
            contents.append(_signed_hash("\n".join(text for _, text in pieces)))
            keys.append(list({text_key(path, text) for path, text in pieces}))
        yield pa.RecordBatch.from_arrays(
            [batch.column("host"), pa.array(contents, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
            ["host", "content", "keys"],
        )


def host_templates(pages: DataFrame, least: int = 3, share: float = 0.9) -> DataFrame:
    """``host`` and ``template``, the keys of the texts that nearly all its pages have in one place.

    Counts all rows of ``pages`` (``host``, ``html``). Pages that differ only in menus, adverts and the
    like are one page. From fewer than ``least`` different pages nothing can be told.
    """
    keyed = pages.mapInArrow(_keys, "host string, content long, keys array<long>")
    # A null key stands for the page itself.
    keyed = keyed.select("host", "content", F.explode(F.concat("keys", F.array(F.lit(None)))).alias("key"))
    counts = materialize(keyed.distinct().groupBy("host", "key").count(), "page-text-counts")
    sizes = counts.where("key is null").select("host", F.col("count").alias("pages"))
    common = counts.where("key is not null").join(sizes.where(F.col("pages") >= least), "host")
    common = common.where(F.col("count") >= share * F.col("pages"))
    return common.groupBy("host").agg(F.collect_list("key").alias("template"))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [
            main_text(page.as_py(), set(template.as_py() or ()))
            for page, template in zip(batch.column("html"), batch.column("template"), strict=True)
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(found, pa.string())],
            ["page_id", "url", "text"],
        )


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every row of ``pages``.

    A host's template is induced from all its pages. Pages without a host take no part in that. A
    null or empty page has an empty text. Repeated rows give a row each. No rows give no rows.
    """
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        "url",
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
        F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)).alias("host"),
    )
    templates = host_templates(pages.where("host <> ''").select("host", "html"))
    return (
        pages.join(materialize(templates, "page-templates"), "host", "left")
        .select("page_id", "url", "html", "template")
        .mapInArrow(_extract, "page_id long, url string, text string")
    )
