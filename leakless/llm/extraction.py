"""Main text of web pages by two passes over text blocks.

The first pass decides the clear blocks: by the element they stand in, the share of their text in
links, their length and their share of stop words. The second labels those that stayed open from
their decided neighbours, long ones first. Few stop words alone never drop a long block, as its
language may be none of those with a list.
"""

from __future__ import annotations

import re
from html import unescape

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakless.llm.common import read_table, row_function

#: Blocks of fewer characters stay open in the first pass unless something else decides.
SHORT_CHARS = 70
#: Share of a block's characters in links above which it is no main text.
MOST_LINKED = 0.5
#: Share of stop words from which a block counts as prose.
LEAST_STOP_WORDS = 0.15
#: Frequent function words of German, English, Spanish and French.
STOP_WORDS = frozenset("""
aber alle als also am an auch auf aus bei bin bis da damit dann das dass dem den denn der des die dies diese dieser doch dort du durch ein eine einem
einen einer eines er es für haben hat hatte hier ich ihr ihre im in ist ja jetzt kann kein keine können man mehr mein mit muss nach nicht noch nur ob
oder ohne schon sehr sein seine sich sie sind so über um und uns unter vom von vor war waren was wenn werden wie wieder will wir wird wo wurde zu zum zur
a about after all also an and any are as at be because been before but by can could did do does for from had has have he her here him his how i if in into
is it its just me more most my no not now of on one only or other our out over she should so some such than that the their them then there these they this
those through to too under up very was we were what when where which while who will with would you your
al algo como con cuando de del desde donde dos el él ella ellos en entre era es esa ese eso esta está estaba este esto fue ha había han hasta hay la las le
les lo los más me mi mientras muy nada ni no nos o otra otro para pero por porque que qué quien se sea según ser si sí sin sobre son su sus también tan
tiene todo todos tu un una uno y ya yo
ai au aussi autre aux avait avec avoir c ce ces cette comme d dans de depuis des deux dont du elle elles en encore entre est et était été être eux fait il ils
j je jusque l la le les leur leurs lui m ma mais même mes moi mon n ne nos notre nous on ont ou où par pas peu peut plus pour qu quand que qui s sa sans se
ses si son sont sous sur t ta te tous tout toute très tu un une vers votre vous y à""".split())

#: Elements whose content is no text to read.
SILENT = {"script", "style", "title", "textarea", "noscript", "template", "svg", "iframe", "object", "select", "button", "math", "canvas", "audio", "video"}
#: Elements that hold no main text.
ASIDE = {"nav", "aside", "footer", "form", "menu", "dialog", "header"}
#: Names in class, id and role that mark such a part, alone or joined as in ``cookie-notice``.
ASIDE_WORDS = frozenset("""ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr
notice notices notification alert popup modal overlay dialog sidebar aside complementary widget menu nav navbar navigation breadcrumb breadcrumbs
footer contentinfo header masthead comment comments commentlist reply replies respond disqus share sharing social related recommended
newsletter subscribe subscription signup login search toolbar pagination pager form hidden""".split())
#: Words that leave such a name its sense when they begin or end it, as in ``site-footer`` or ``comments-area``; ``has-sidebar`` names something else.
PLACES = {"site", "page", "main", "global", "top", "bottom", "post"}
HOLDERS = frozenset("""area articles bar block body box button buttons container icons inner item items link links list posts section slot stories unit
wrap wrapper""".split())
ARTICLE = {"article", "main"}
#: Elements inside a line of text; every other one starts a new block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
          "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

_MARKUP = re.compile(r"""<(?:!--(?:.*?--!?>|.*)|(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>(?:=\s*+(?:"[^"]*+(?:"|$)|'[^']*+(?:'|$))?|[^>=])*+)(?:>|$)|[!?/][^>]*+(?:>|$))""", re.S)
_MARKS = re.compile(r"""(?:^|[\s"'/])(?:class|id|role)\s*=\s*(?:"([^"]*)|'([^']*)|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[^\W\d_]+")
_HIDDEN = re.compile(r"""\shidden(?:[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)


def _aside_words(name: str) -> set[str]:
    """The words of a class name, id or role if they mark a part without main text as a whole, else none."""
    found = [w for w in re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower()) if w]
    found = found[1:] if len(found) > 1 and found[0] in PLACES else found
    found = found[:-1] if len(found) > 1 and found[-1] in HOLDERS else found
    return set(found) if ASIDE_WORDS.issuperset(found) else set()


def _marked_aside(rest: str) -> set[str]:
    """The words in an element's class, id and role that mark it as no main text."""
    if not rest or "=" not in rest and "hidden" not in rest:
        return set()
    found = {w for groups in _MARKS.findall(rest) for name in "".join(groups).split() for w in _aside_words(name)}
    return found | ({"hidden"} if _HIDDEN.search(rest) else set())


def text_blocks(html: str | None) -> list[tuple[str, int, bool, bool]]:
    """Blocks of a page in order: text, characters in links, whether in an article, whether in a part without main text.

    An article in a part that only its class, id or role marks is main text all the same, unless it is marked itself or
    stands in another article, as comments do. Unclosed elements end with the one around them; a script or comment that
    never closes takes the rest.
    """
    html = html or ""
    blocks: list[tuple[str, int, bool, bool]] = []
    parts: list[str] = []
    stack: list[tuple[str, bool, bool]] = []  # open elements: name, in an article, in a part without main text
    at, links, linked = 0, 0, 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            _, inside, aside = stack[-1] if stack else ("", False, False)
            blocks.append((text, linked, inside, aside))
        parts.clear()
        linked = 0

    for _ in iter(int, 1):
        tag = _MARKUP.search(html, at)
        piece = html[at:tag.start()] if tag else html[at:]
        if piece:
            parts.append(piece)
            linked += len(piece) * (links > 0)
        if not tag:
            break
        at, name = tag.end(), (tag["name"] or "").lower()
        if not name:
            continue
        if name in SILENT:
            if not tag["end"]:
                close = re.compile(rf"</{re.escape(name)}(?=[\s/>]|$)[^>]*>?", re.I).search(html, at)
                at = close.end() if close else len(html) if name in ("script", "style", "title", "textarea") else at
            continue
        if name == "a":
            links = 0 if tag["end"] else 1
        if name in INLINE:
            marks = set() if tag["end"] or name in VOID else _marked_aside(tag["rest"])
            if not marks and not (tag["end"] and any(e[0] == name for e in stack)):
                continue
        elif name in ("br", "hr", "input"):
            parts.append(" ")
            continue
        flush()
        if tag["end"]:
            open_at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if open_at is not None:
                del stack[open_at:]
                links = 0 if name not in INLINE else links
        elif name not in VOID:
            if stack and stack[-1][0] == "p" and name not in INLINE or stack and name == "li" == stack[-1][0]:
                stack.pop()
            _, inside, aside = stack[-1] if stack else ("", False, False)
            marks = set() if name in ("html", "body") else _marked_aside(tag["rest"])
            if name in ARTICLE:
                open_names = {e[0] for e in stack} if aside else set()
                stack.append((name, True, aside and (bool(marks) or "article" in open_names or not open_names.isdisjoint(ASIDE - {"header"}))))
                continue
            own = name in ASIDE or bool(marks)
            if inside and (name == "header" or marks == {"header"}):  # an article's own heading
                own = False
            stack.append((name, inside or name in ARTICLE, aside or own))
    flush()
    return blocks


def classify(text: str, linked: int, inside: bool, aside: bool) -> bool | None:
    """First pass: whether a block is main text, or None if nothing decides: it is short, or has few stop words outside an article."""
    if aside or linked > MOST_LINKED * len(text):
        return False
    if len(text) < SHORT_CHARS:
        return None
    if inside:
        return True
    found = _WORD.findall(text.lower())
    return True if found and sum(w in STOP_WORDS for w in found) >= LEAST_STOP_WORDS * len(found) else None


def _neighbours(labels: list[bool | None]) -> list[list[tuple[int, bool]]]:
    """For each block the distance and label of the nearest decided one before it and after it, as far as there are any."""
    near: list[list[tuple[int, bool]]] = [[] for _ in labels]
    for order in (range(len(labels)), range(len(labels) - 1, -1, -1)):
        last = None
        for i in order:
            if last is not None:
                near[i].append((abs(i - last), labels[last]))
            last = i if labels[i] is not None else last
    return near


def main_text(html: str | None) -> str:
    """Main text of a page, its blocks joined by a blank; empty for null and for pages without any.

    A page with an article has its main text there. Of the open blocks, long ones are main text if a nearest decided block
    on either side is. All of them are where they hold more text than the blocks with stop words: the page's language then
    has no list. Short ones take the label of the nearest decided block of the same part, of the one before if two are as
    near; without any they count as main text in an article only.
    """
    blocks = text_blocks(html)
    if any(inside and not aside for _, _, inside, aside in blocks):
        blocks = [b for b in blocks if b[2]]
    labels = [classify(*block) for block in blocks]
    unsure = [i for i, (block, label) in enumerate(zip(blocks, labels, strict=True)) if label is None and len(block[0]) >= SHORT_CHARS]
    if unsure:
        unlisted = sum(len(blocks[i][0]) for i in unsure) > sum(len(block[0]) for block, label in zip(blocks, labels, strict=True) if label)
        near = _neighbours(labels)
        for i in unsure:
            labels[i] = unlisted or any(label for _, label in near[i])
    near = _neighbours([None if b[3] and b[2] else label for b, label in zip(blocks, labels, strict=True)])  # what stands apart in an article says nothing of it
    kept = []
    for block, label, around in zip(blocks, labels, near, strict=True):
        if label is None:
            label = min(around, key=lambda x: x[0], default=(0, block[2]))[1]
        if label:
            kept.append(block[0])
    return " ".join(kept)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Every column of ``pages`` plus ``text``, the main text of its HTML; a column of that name is replaced."""
    found = pages.withColumn("__main", row_function(lambda: lambda html: (main_text(html),), "text string")(F.col(html_col)))
    return found.withColumn("text", F.col("__main.text")).drop("__main")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
