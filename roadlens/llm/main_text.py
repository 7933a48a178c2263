"""Main text of web pages: the article, without what surrounds it.

A page is read as a list of blocks.  Parts that name themselves as something else (menus,
footers, adverts, reader comments) are left out at once.  Two passes then decide on the
other blocks.  The first knows running text by its length and its share of stop words, and
lists of links by their share of linked characters.  The second gives each undecided block,
mostly a short one, the label of the nearest decided one.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from roadlens.llm.tables import read_table

#: Frequent function words of English, German, French, Spanish.
STOP_WORDS = frozenset("""
a about all an and are as at be but by can for from had has have he her his if in into is it its more no not of on or
our she so than that the their them then there they this to was we were what when which who will with you
aber als am auch auf aus bei bin bis das dass dem den der des die doch ein eine einer er es hat ich im ist mit nach
nicht nur oder sich sie sind so und uns vom von vor war wie wir zu zum zur über
au aux avec ce cette dans de du elle en est et il ils je la le les leur mais ne nous ou par pas plus pour qu que qui
sa se ses son sur un une vous été être
al como con del el ella es esta este fue ha hay lo los las más muy para pero por se sin sobre su sus también una y
""".split())

#: Elements that never hold the article.
_OTHER_PARTS = frozenset("nav footer aside form menu dialog button select object iframe svg canvas audio video".split())
#: Words in a class, id or role that name such a part.
_OTHER_NAMES = frozenset("""
ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner
nav navbar navigation menu breadcrumb breadcrumbs toolbar pagination masthead header footer contentinfo
sidebar complementary widget related recommended share sharing social
notice notices cookie cookies consent gdpr alert popup modal dialog overlay newsletter subscribe subscription paywall
comment comments reply replies respond disqus form search login signup
""".split())
#: A name with one of these words speaks of the page's layout: "with-sidebar".
_LAYOUT = frozenset("with without has no".split())
_INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s
samp small span strike strong sub sup time tt u var wbr""".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())

_MARKUP = re.compile(r"""
    <!--.*?(?:-->|\Z)                                                                # comments
  | <(script|style|noscript|template|title|textarea)\b[^>]*>.*?(?:</\1\s*>|\Z)       # text that isn't shown
  | <(/?)([a-z][^\s/<>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>                            # tags
  | <[!?/][^>]*>?                                                                    # declarations, malformed tags
""", re.X | re.S | re.I)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")

SHORT, MOST_LINKED, STOP_SHARE = 70, 0.33, 0.3


def _names_other_part(attributes: str) -> bool:
    for value in _NAMES.findall(attributes):
        for name in value.strip("\"'").split():
            words = set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", name).lower()))
            if words & _OTHER_NAMES and not words & _LAYOUT:
                return True
    return False


def _hidden(attributes: str) -> bool:
    return (re.search(r"(?<![\w-])hidden(?![\w-])", _QUOTED.sub("", attributes), re.I) is not None
            or re.search(r"display\s*:\s*none", attributes, re.I) is not None)


class Block:
    """Text between two block elements' edges; ``linked`` counts its characters inside links."""

    def __init__(self, article: bool, heading: bool):
        self.parts, self.linked, self.article, self.heading = [], 0, article, heading

    def close(self) -> None:
        self.text = " ".join("".join(self.parts).split())


def blocks(page: str) -> list[Block]:
    """The filled blocks of ``page`` outside the parts that name themselves as something else."""
    found = [Block(False, False)]
    # open elements: name, and whether they lie in another part, an article, a link, a heading
    stack = [("", False, False, False, False)]
    open_names: dict[str, int] = {}

    def close(name: str) -> None:
        while open_names.get(name):
            closed = stack.pop()[0]
            open_names[closed] -= 1
            if closed == name:
                return

    def take(text: str) -> None:
        if text and not stack[-1][1]:
            text = unescape(text)
            found[-1].parts.append(text)
            if stack[-1][3]:
                found[-1].linked += len(text.strip())

    end = 0
    for mark in _MARKUP.finditer(page):
        take(page[end:mark.start()])
        end = mark.end()
        name = (mark[3] or "").lower()
        if not name:
            continue
        if name == "br":
            take(" ")
            continue
        if mark[2]:
            close(name)
        elif name not in _EMPTY:
            if name not in _INLINE:
                close("p")
            if name == "main":
                stack[1:], open_names = [], {}
            _, other, article, link, heading = stack[-1]
            if name not in ("html", "body", "main"):
                other = (other or name in _OTHER_PARTS or (name == "header" and not article)
                         or _names_other_part(mark[4]) or _hidden(mark[4]))
            stack.append((name, other, article or name in ("article", "main"), link or name == "a",
                          heading or re.fullmatch("h[1-6]", name) is not None))
            open_names[name] = open_names.get(name, 0) + 1
        if name not in _INLINE:
            found.append(Block(stack[-1][2], stack[-1][4]))
    take(page[end:])
    for block in found:
        block.close()
    return [block for block in found if block.text]


def _first_label(block: Block, stop_words: frozenset[str]) -> bool | None:
    """Whether ``block`` belongs to the text; None where the block alone doesn't tell."""
    if block.linked > MOST_LINKED * len(block.text) or ("©" in block.text and not block.article):
        return False
    if len(block.text) < SHORT:
        return None
    words = re.findall(r"\w+", block.text.lower())
    if sum(word in stop_words for word in words) >= STOP_SHARE * len(words) > 0:
        return True
    return None if block.article else False


def main_text(page: str | None, stop_words: frozenset[str] = STOP_WORDS) -> str:
    """The main text of one page, its blocks joined by blanks; empty if it has none."""
    parts = blocks(page or "")
    # A page that marks its article is decided inside it: there, what surrounds a block is text.
    inside = any(block.article for block in parts)
    parts = [block for block in parts if block.article or not inside]
    labels = [_first_label(block, stop_words) for block in parts]
    before, after = [(inside, len(parts))] * len(parts), [(inside, len(parts))] * len(parts)
    for nearest, order in ((before, range(len(parts))), (after, reversed(range(len(parts))))):
        label, distance = inside, 0
        for i in order:
            distance += 1
            nearest[i] = label, distance
            if labels[i] is not None:
                label, distance = labels[i], 0
    kept = []
    for block, label, (left, far), (right, near) in zip(parts, labels, before, after):
        if label is None:
            # A heading goes with what follows it; between equally near neighbours, the surroundings decide.
            label = right if block.heading or near < far else left if far < near or left == right else inside
        if label:
            kept.append(block.text)
    return " ".join(kept)


def with_main_text(pages: DataFrame, html_col: str = "html", stop_words: frozenset[str] = STOP_WORDS) -> DataFrame:
    """``pages`` with the main text of ``html_col`` as ``text`` in its place.

    Null and empty pages, and pages without running text, have an empty text.  Character
    references are decoded and white space inside a block is one blank.  A column that is
    already named ``text`` is replaced; the others and repeated rows stay as they are.
    """
    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py(), stop_words) for page in html], pa.string())

    others = [name for name in pages.columns if name not in (html_col, "text")]
    return pages.select(*others, extract(F.col(html_col)).alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of the table ``pages``."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return with_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
