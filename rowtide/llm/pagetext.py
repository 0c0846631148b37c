"""The main text of web pages, found by classifying their blocks in two passes."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Frequent function words by language.
STOP_WORDS = {
    "en": "a an and are as at be been but by for from had has have he her his if in is it its not of on or she so "
          "that the their they this to was we were which who will with you",
    "fr": "au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas plus "
          "pour qu que qui sa se ses son sur un une vous",
    "de": "als am an auch auf aus bei das dem den der des die ein eine einem einen einer er es für hat ich im in ist "
          "mit nicht noch oder sich sie sind so und von war wie zu zum zur",
    "es": "al como con de del el ella en entre es esta este fue ha la las lo los más no o para pero por que se si sin "
          "sobre su sus también un una y ya",
    "it": "a al alla anche che chi con da dal dei del della delle di e è gli ha i il in la le lo ma nel nella non o per "
          "più se si sono su un una",
    "pt": "a ao as com como da das de do dos e é em foi mais mas na não no o os ou para pela pelo por que se seu sua um uma",
    "nl": "aan als bij dat de die door een en er het hij in is maar met niet of om ook op te tot uit van voor was wat ze zijn",
    "ru": "а без бы был была в во все для до его ее же за и из или к как когда мы на не но о об он она они от по при с так "
          "то у что это я",
}
_STOP = {lang: frozenset(words.split()) for lang, words in STOP_WORDS.items()}

#: Elements whose content is never text of the page.
HIDDEN = frozenset("script style noscript template svg iframe object math head title textarea select button".split())
#: Elements that hold the page's frame and not its article.
FRAME = frozenset("nav header footer aside form menu dialog".split())
#: Elements that hold the article.
ARTICLE = frozenset("article main".split())
#: Class names, ids and roles of frame elements, alone or as the last part of a name such as "site-footer".
FRAME_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments comentarios "
    "commentaires complementary contentinfo consent cookie cookies disclaimer disqus footer gdpr kommentare masthead "
    "menu modal nav navbar navigation newsletter notice notices notification pagination popup promo related "
    "replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar".split())
#: Elements that end the block before them and start a new one.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Of the blocks, the ones that decide whether the text after them is a heading.
_LEAVES = _HEADINGS | frozenset("p li dt dd tr hr".split())
_LISTS_AND_TABLES = frozenset("ul ol menu dl table".split())
_SECTIONS = frozenset("thead tbody tfoot".split())
#: Elements whose end tag may be missing: what an opening one closes.
_CLOSED_BY = {"li": frozenset(("li",)), "dt": frozenset(("dt", "dd")), "dd": frozenset(("dt", "dd")),
              "tr": frozenset(("tr",)), **dict.fromkeys(_SECTIONS, _SECTIONS | {"tr"})}
_SPACED = frozenset(("br", "td", "th", "img", "option"))

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attrs>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(?P<end2>/?)(?P<name2>[a-zA-Z][^\s/>]*)(?P<attrs2>[^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[^\W\d_]+")


def _close_implied(stack: list[tuple[str, bool, bool]], name: str) -> None:
    """Close the open elements that end where ``name`` opens, though their end tags are missing."""
    if stack and (stack[-1][0] == "p" or stack[-1][0] in _HEADINGS and name in _HEADINGS):
        stack.pop()
    closed = _CLOSED_BY.get(name, ())
    in_table = name == "tr" or name in _SECTIONS
    i, first = len(stack) - 1, None
    while closed and i >= 0 and (stack[i][0] != "table" if in_table else stack[i][0] in ("address", "div", *closed)):
        if stack[i][0] in closed:
            first = i
            if not in_table:
                break
        i -= 1
    if first is not None and (not in_table or i >= 0):
        del stack[first:]


def _close_cell(stack: list[tuple[str, bool, bool]]) -> None:
    """Close what is open in a table's cell."""
    row = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] in ("tr", "table")), None)
    if row is not None:
        del stack[row + 1 + (stack[row][0] == "table" and len(stack) > row + 1 and stack[row + 1][0] in _SECTIONS):]


@dataclass
class Block:
    text: str
    linked: int          # characters inside links
    article: bool        # inside an article or main element
    heading: bool


def _framed(attrs: str) -> bool:
    for m in _NAMED.finditer(attrs):
        for name in re.split(r"\s+", (m[1] or m[2] or m[3] or "").lower()):
            *before, last = re.split(r"[-_]+", name)
            if last in FRAME_NAMES and not {"with", "has", "no", "without"} & set(before):
                return True
    return False


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, without its hidden and frame elements."""
    out: list[Block] = []
    parts: list[str] = []
    state = {"linked": 0, "heading": False}
    stack: list[tuple[str, bool, bool]] = []     # open containers: name, left out, part of an article
    link = False
    unclosed: set[str] = set()                   # hidden elements without an end tag from here on
    at, size = 0, len(page)

    def flush() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            out.append(Block(text, state["linked"], bool(stack and stack[-1][2]), state["heading"]))
        parts.clear()
        state.update(linked=0, heading=False)

    while at < size:
        m = _TOKEN.search(page, at)
        stop = m.start() if m else size
        if stop > at and not (stack and stack[-1][1]):
            parts.append(page[at:stop])
            if link:
                state["linked"] += stop - at
        if not m:
            break
        at = m.end()
        name = (m["name"] or m["name2"] or "").lower()
        if not name:
            continue
        if m["end"] or m["end2"]:
            if name == "a":
                link = False
            elif name in ("td", "th"):
                _close_cell(stack)
            elif name in BLOCKS:
                flush()
                inner = name in _LEAVES     # ends in its own list or table only
                open_at = next((i for i in range(len(stack) - 1, -1, -1)
                                if stack[i][0] == name or inner and stack[i][0] in _LISTS_AND_TABLES), None)
                if open_at is not None and stack[open_at][0] == name:
                    del stack[open_at:]
            continue
        if name in HIDDEN:
            if not (m["attrs"] or "").rstrip().endswith("/") and name != "head":
                close = None if name in unclosed else re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
                if not close:
                    unclosed.add(name)
                at = close.end() if close else size if name in ("script", "style", "textarea") else at
            continue
        attrs = m["attrs"] or m["attrs2"] or ""
        if name == "a":
            link = True
        elif name in _SPACED:
            parts.append(" ")
            if name in ("td", "th"):
                _close_cell(stack)
        elif name in BLOCKS:
            flush()
            link = False
            if name in _LEAVES:
                state["heading"] = name[0] == "h" and name != "hr"
            _close_implied(stack, name)
            if name != "hr":
                above = stack[-1] if stack else ("", False, False)
                out_of_page = name not in ("html", "body") and (
                    name in FRAME or (name != "main" and _framed(attrs)))
                stack.append((name, above[1] or out_of_page, above[2] or name in ARTICLE))
    flush()
    return out


def main_text(page: str, low: float = 0.08, high: float = 0.2, short: int = 60, links: float = 0.5) -> str:
    """The blocks of the article, white space collapsed, joined by blank lines.

    First pass: outside any article element a block mostly made of links is left out; one with
    ``high`` stop-word density in the page's language and more than ``short`` characters is kept; a
    longer one below ``low`` outside any article element is left out.  Where the long blocks together
    do not reach ``high`` in any known language, density says nothing and they are all kept.  Second pass: what is undecided takes
    the label of the nearest decided block, a heading that of the next one.  Between equally
    near neighbours that differ, and where nothing is decided, an article element decides.
    """
    found = blocks(page)
    words = [[w.lower() for w in _WORD.findall(b.text)] for b in found]
    hits = {lang: [sum(map(stop.__contains__, w)) for w in words] for lang, stop in _STOP.items()}
    long = [len(b.text) > short and b.linked <= links * len(b.text) for b in found]
    in_long = lambda numbers: sum(n for n, is_long in zip(numbers, long) if is_long)
    counts = max(hits.values(), key=lambda h: (in_long(h), sum(h)))
    known = in_long(counts) >= high * in_long(map(len, words))
    label: list[bool | None] = []
    for b, w, n in zip(found, words, counts):
        density = n / max(1, len(w))
        if b.linked > links * len(b.text):
            label.append(None if b.article else False)
        elif len(b.text) > short and (density >= high or not known):
            label.append(True)
        elif len(b.text) > short and density < low and not b.article:
            label.append(False)
        else:
            label.append(None)
    before, after = [None] * len(found), [None] * len(found)
    for order, near in ((range(len(found)), before), (range(len(found) - 1, -1, -1), after)):
        last = None
        for i in order:
            last = i if label[i] is not None else last
            near[i] = last
    kept = []
    for i, b in enumerate(found):
        keep = label[i]
        if keep is None:
            p, n = before[i], after[i]
            if b.heading and n is not None:
                keep = label[n]
            elif p is not None and n is not None and label[p] != label[n]:
                keep = b.article if i - p == n - i else label[p if i - p < n - i else n]
            else:
                keep = b.article if p is None and n is None else label[n if p is None else p]
            keep = keep or b.article
        if keep:
            kept.append(b.text)
    return "\n\n".join(kept)


def extract(page: Column) -> Column:
    """The main text of each page; null and empty pages give an empty string."""
    @F.arrow_udf("string")
    def of(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "") for p in pages], pa.string())

    return of(page)
