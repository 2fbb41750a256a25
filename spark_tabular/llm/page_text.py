"""Main text of web pages, by wrappers inferred from the pages of each host.

A wrapper is a regular expression without alternatives over a page's elements:
some are optional, some groups repeat, and text is a slot. It grows by aligning
one page after another: elements that come in another order, or again, join one
repeated group, and what only some pages have is optional. A slot keeps the
texts that all differing pages have there, and how much of its text is linked.

So a host's wrapper tells its pages' own text from texts that never change and
from lists of links. Tags and class names add what one page alone shows; a name
is not believed where it surrounds the page's own text.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tabular.llm.tables import read_corpus, stored

# Possessive parts keep the time in proportion to the page, whatever is left open in it. Quotes count only after "=".
_TOKEN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|<(script|style|textarea|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+(?:>|\Z)|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*'|[^\s>]*+))*+)(?:>|\Z)"""
    r"""|<[!?/][^>]*+(?:>|\Z)""", re.S | re.I)
_ATTRIBUTE = re.compile(r"""(?<![^\s"'/])([^\s=]++)\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S+))""")
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr br img input".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never shown as text, and those that an opening tag of the same kind ends.
HIDDEN = set("noscript template select svg".split())
SELF_ENDING = set("p li dt dd tr td th option".split())
ASIDE_TAGS = set("head title nav header footer aside button dialog menu".split())
LANDMARKS = set("article main nav header footer aside".split())


def _names(words: str) -> re.Pattern:
    return re.compile(rf"(?:^|[\s_-])(?:{'|'.join(words.split())})(?:$|[\s_-])", re.I)


# Names of what stands beside an article however long it is, and names that whole pages carry as well.
ASIDE_NAMES = _names(
    "ads? adverts? advertisement sponsor(?:ed)? cookies? consent popup modal breadcrumbs? newsletter copyright comments? repl(?:y|ies) responses? discussion disqus")
LOOSE_NAMES = _names("promo banner notice nav(?:igation|bar)? menu sidebar widget header footer share social related recommended subscribe login search")
# Such a name tells what stands beside an element's text, as in "with-sidebar".
BESIDE_NAMES = re.compile(r"(?<!\S)(?:has|with|no)[_-]\S+", re.I)
# Elements nested deeper than this count as standing side by side.
MOST_NESTED = 150
MERGED_PARTS = 256


def digest(*parts: str) -> str:
    return hashlib.blake2b("\0".join(parts).encode("utf-8", "surrogatepass"), digest_size=8).hexdigest()


@lru_cache(100_000)
def place_key(around: str, label: str) -> str:
    """What names a place in a page: the kinds of all elements around it."""
    return digest(around, label)


@lru_cache(10_000)
def kind_of(name: str, attributes: str) -> tuple[str, bool, bool]:
    """An element's label, and whether its names firmly or loosely tell an aside.

    The label has the tag, the first class and what marks an aside. Ids, further
    classes and classes with digits often differ on every page.
    """
    named = [(kind.lower(), next(filter(None, values), "")) for kind, *values in _ATTRIBUTE.findall(attributes)]
    marks = [c for kind, value in named if kind == "class" for c in value.split() if not any(map(str.isdigit, c))][:1]
    names = BESIDE_NAMES.sub("", " ".join(value for kind, value in named if kind in ("class", "id", "role")))
    # Classes of the whole page tell what it contains, such as a menu.
    aside, loose = (None, None) if name in ("html", "body") else (ASIDE_NAMES.search(names), LOOSE_NAMES.search(names))
    if mark := aside or loose:
        marks.append(mark[0].strip(" \t\n\r\f_-").lower())
    return ".".join([name, " ".join(marks)]) if marks else name, bool(aside), bool(loose) or name == "form"


class Element:
    """An element of a page, and the one around it."""

    __slots__ = ("name", "parent", "label", "key", "depth", "aside", "loose")

    def __init__(self, name: str, attributes: str, parent: Element | None):
        self.name, self.parent = name, parent
        self.label, self.aside, self.loose = kind_of(name, attributes)
        self.key = place_key(parent.key, self.label) if parent else ""
        self.depth = parent.depth + 1 if parent else 0


def read_page(page: str) -> tuple[list[Element], list[tuple[Element, str, int]]]:
    """A page's elements, outer ones first, and its blocks of text: the element around, the text, and how much of it is linked."""
    root = Element("", "", None)
    elements, blocks, path, open_ = [root], [], [root], Counter()
    parts: list[str] = []
    linked, link, last, hidden = 0, False, 0, ""
    unclosed: set[str] = set()

    def end_block() -> None:
        nonlocal linked, link
        if text := " ".join(html.unescape("".join(parts)).split()):
            blocks.append((path[-1], text, min(linked, len(text))))
        parts.clear()
        linked, link = 0, False

    def close(name: str) -> None:
        while True:
            ended = path.pop().name
            open_[ended] -= 1
            if ended == name:
                return

    for token in _TOKEN.finditer(page):
        if not hidden:
            between = page[last : token.start()]
            parts.append(between)
            linked += len(between) if link else 0
        last = token.end()
        name, attributes = (token[3] or "").lower(), token[4] or ""
        if hidden or not name:
            hidden = "" if token[2] and name == hidden else hidden
            continue
        if name in HIDDEN:
            if not token[2] and not attributes.endswith("/") and name not in unclosed:
                if re.compile(f"</{name}", re.I).search(page, last):
                    hidden = name
                else:
                    unclosed.add(name)
            continue
        if name == "a":
            link = not token[2]
        if name in INLINE:
            parts.append(" " if name == "br" else "")
            continue
        end_block()
        if token[2]:
            if open_[name]:
                close(name)
        elif name not in VOID:
            if path[-1].name == "p" or name in SELF_ENDING and path[-1].name == name:
                close(path[-1].name)
            elements.append(Element(name, attributes, path[-1] if path[-1].depth < MOST_NESTED else path[-1].parent))
            path.append(elements[-1])
            open_[name] += 1
    if not hidden:
        parts.append(page[last:])
    end_block()
    return elements, blocks


def page_tree(page: str) -> dict:
    """A page as a wrapper: nodes with their kinds of children, the order of these, and a slot for text."""
    blocks = read_page(page)[1]
    root = {"count": 1, "having": {}, "kids": {}, "order": []}
    nodes = {"": root}
    rows: dict[Element, list[str]] = {}

    def node_of(element: Element) -> dict:
        """The node that all elements of this kind at this place share."""
        if element.key not in nodes:
            above = node_of(element.parent)
            nodes[element.key] = above["kids"][element.label] = {"count": 0, "having": {}, "kids": {}, "order": []}
        return nodes[element.key]

    whole = digest(*(text for _, text, _ in blocks))
    entered: set[Element] = set()
    for element, text, linked in blocks:
        node = node_of(element)
        inner = element
        while inner.parent and inner not in entered:
            entered.add(inner)
            rows.setdefault(inner.parent, []).append(inner.label)
            inner = inner.parent
        rows.setdefault(element, []).append("#")
        slot = node.setdefault("slot", {"pages": 1, "chars": 0, "linked": 0, "same": [], "first": whole, "last": whole})
        slot["chars"] += len(text)
        slot["linked"] += linked
        slot["same"].append(digest(element.key, text))
    for element, labels in rows.items():
        node = nodes[element.key]
        node["count"] += element.parent is not None
        for label in set(labels):
            node["having"][label] = node["having"].get(label, 0) + 1
        order = [[["#"], False]] if labels == ["#"] else in_groups(labels)
        if order != node["order"]:
            node["order"] = aligned(node["order"], order)
    for node in nodes.values():
        if "slot" in node:
            node["slot"]["same"] = sorted(set(node["slot"]["same"]))
    return root


def in_groups(labels: list[str]) -> list[list]:
    """Turn a sequence of labels into groups, each ``[labels, repeats]``; what stands between two equal labels joins their group."""
    final = {label: i for i, label in enumerate(labels)}
    groups: list[list] = []
    reach = -1
    for i, label in enumerate(labels):
        if i > reach:
            groups.append([{}, False])
        groups[-1][0][label] = None
        groups[-1][1] = groups[-1][1] or final[label] > i
        reach = max(reach, final[label])
    return [[list(names), repeats] for names, repeats in groups]


def aligned(a: list[list], b: list[list]) -> list[list]:
    """Align two sequences of groups. Where their orders disagree, the groups between become one that repeats."""
    place = {label: i for i, (labels, _) in enumerate(a) for label in labels}
    reach = list(range(len(a)))
    repeats = [r for _, r in a]
    joining: dict[int, list[str]] = {}
    behind: dict[int, list[list]] = {}
    last = -1
    for labels, again in b:
        known = [place[x] for x in labels if x in place]
        if not known:
            behind.setdefault(last, []).append([labels, again])
            continue
        low, high = min(known), max(*known, last)
        reach[low] = max(reach[low], high)
        repeats[low] = repeats[low] or again or high > low
        joining.setdefault(low, []).extend(x for x in labels if x not in place)
        if low <= last:
            # What stood between joins the group as well.
            joining[low] += [x for own, _ in behind.pop(last, []) for x in own]
        last = high
    out = behind.get(-1, [])
    until = -1
    for i, (labels, _) in enumerate(a):
        if i > until:
            out.append([[], False])
        group = out[-1]
        until = max(until, reach[i])
        group[0] = [*group[0], *labels, *joining.get(i, [])]
        group[1] = group[1] or repeats[i] or bool(joining.get(i))
        for own, again in behind.get(i, []):
            if i < until:
                group[0] += own
            else:
                out.append([own, again])
    return out


def merged(a: dict, b: dict) -> dict:
    """One wrapper that matches what either matches."""
    kids = a["kids"] | {label: merged(a["kids"][label], kid) if label in a["kids"] else kid for label, kid in b["kids"].items()}
    having = a["having"] | {label: a["having"].get(label, 0) + n for label, n in b["having"].items()}
    order = a["order"] if a["order"] == b["order"] else aligned(a["order"], b["order"])
    out = {"count": a["count"] + b["count"], "having": having, "kids": kids, "order": order}
    slots = [x["slot"] for x in (a, b) if "slot" in x]
    if len(slots) == 2:
        out["slot"] = {k: slots[0][k] + slots[1][k] for k in ("pages", "chars", "linked")} | {
            "same": sorted(set(slots[0]["same"]) & set(slots[1]["same"])),
            "first": min(s["first"] for s in slots), "last": max(s["last"] for s in slots)}
    elif slots:
        out["slot"] = slots[0]
    return out


def expression(node: dict) -> str:
    """The wrapper as text: ``#`` is a text slot, ``?`` marks what is optional and ``+`` a group that repeats."""
    def item(label: str, alone: bool) -> str:
        inner = "#" if label == "#" else f"<{label}>{expression(node['kids'][label])}</>"
        return inner if alone and node["having"][label] == node["count"] else f"({inner})?"

    groups = [("".join(item(label, len(labels) == 1) for label in labels), repeats) for labels, repeats in node["order"]]
    return "".join(f"({text})+" if repeats else text for text, repeats in groups)


def slot_evidence(wrapper: dict) -> tuple[dict[str, int], list[str]]:
    """Texts that never change, with the number of pages that agree, and the places whose text is mostly links.

    Copies of one page agree in everything, so they are no evidence.
    """
    constants, links = {}, []

    def walk(node: dict, key: str) -> None:
        if slot := node.get("slot"):
            if slot["first"] != slot["last"]:
                constants.update(dict.fromkeys(slot["same"], slot["pages"]))
            if 2 * slot["linked"] >= slot["chars"]:
                links.append(key)
        for label, kid in node["kids"].items():
            walk(kid, place_key(key, label))

    walk(wrapper, "")
    return constants, links


def own_places(elements: list[Element], blocks: list[tuple[Element, str, int]], constants: dict[str, int]) -> dict[Element, str]:
    """Elements that are no asides, each with which of article and main is around it.

    An element that holds all of a page's articles surrounds them, whatever its
    name. So does a form with the page's landmarks in it, and an element with a
    loose name that holds most of the page's own text.
    """
    articles, landmarks, mass = Counter(), Counter(), Counter()
    for e in reversed(elements):
        articles[e] += e.name in ("article", "main") and not e.aside
        if e.parent:
            articles[e.parent] += articles[e]
            landmarks[e.parent] += landmarks[e] + (e.name in LANDMARKS)
    root = elements[0]

    def surrounds(e: Element) -> bool:
        return 0 < articles[e] == articles[root] and e.name not in ("article", "main")

    firm: dict[Element, str] = {}
    for e in elements:
        if not e.parent or e.parent in firm:
            around = firm[e.parent] if e.parent else ""
            # A header inside an article holds its heading.
            if not (e.name in ASIDE_TAGS and not (around and e.name == "header") or e.aside and not surrounds(e)):
                firm[e] = "article" if e.name == "article" else around or ("main" if e.name == "main" else "")
    for e, text, linked in blocks:
        if e in firm and digest(e.key, text) not in constants:
            mass[e] += len(text) - linked
    for e in reversed(elements):
        if e.parent:
            mass[e.parent] += mass[e]
    own: dict[Element, str] = {}
    for e in elements:
        if e in firm and (not e.parent or e.parent in own):
            most = 2 * mass[e] > mass[root] and (e.name != "form" or bool(constants))
            heading = e.name == "header" and firm[e]
            if not e.loose or heading or surrounds(e) or most or e.name == "form" and landmarks[e]:
                own[e] = firm[e]
    return own


def main_text(page: str, constants: dict[str, int], links: set[str]) -> str:
    """A page's main text, one block to a line.

    That is the text of its article or main element, unless more text stands
    outside. Asides, lists of links and texts that never change are left out.
    The fewer pages agree in a text, the more other text there must be to give it up:
    two pages may just share their article.
    """
    def mass(found: list) -> int:
        return sum(len(text) - linked for _, text, linked in found)

    elements, blocks = read_page(page)
    own = own_places(elements, blocks, constants)
    found = [b for b in blocks if b[0] in own]
    article = "article" if "article" in own.values() else "main"
    inside = [b for b in found if own[b[0]] == article]
    running = [b for b in found if own[b[0]] == article or b[0].key not in links or 2 * b[2] < len(b[1])]
    agreeing = {id(b): constants.get(digest(b[0].key, b[1]), 0) for b in running if own[b[0]] != "article"}
    changing = [b for b in running if not agreeing.get(id(b))]
    doubt = sum(len(b[1]) / max(agreeing[id(b)] - 1, 1) for b in running if agreeing.get(id(b)))
    if mass(changing) < doubt:
        changing = running
    if inside and 2 * mass(inside) >= mass(changing):
        kept = set(map(id, changing))
        changing = [b for b in inside if id(b) in kept]
    return "\n".join(text for _, text, _ in changing)


def _partial_wrappers(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    found: dict[str, dict] = {}
    for frame in frames:
        for host, page in zip(frame["host"], frame["html"], strict=True):
            tree = page_tree(page or "")
            found[host] = merged(found[host], tree) if host in found else tree
    if found:
        yield pd.DataFrame({"host": list(found), "wrapper": [json.dumps(w) for w in found.values()]})


def _merged_rows(rows: pd.DataFrame) -> dict:
    wrapper, *others = map(json.loads, sorted(rows["wrapper"]))
    for other in others:
        wrapper = merged(wrapper, other)
    return wrapper


def _joined_wrapper(rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"host": [rows["host"].iloc[0]], "wrapper": [json.dumps(_merged_rows(rows))]})


def _whole_wrapper(rows: pd.DataFrame) -> pd.DataFrame:
    wrapper = _merged_rows(rows)
    constants, links = slot_evidence(wrapper)
    return pd.DataFrame({
        "host": [rows["host"].iloc[0]], "constants": [json.dumps(constants)], "links": [json.dumps(links)], "wrapper": [expression(wrapper)]})


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """A wrapper for each host, from all of its pages (``host``, ``html``): host, wrapper, and as JSON its constant texts and places of links.

    Wrappers merge within each partition, then over groups of partitions, then
    by host, so no task gets one from every partition of a large table.
    """
    partial = pages.select("host", "html").mapInPandas(_partial_wrappers, "host string, wrapper string")
    partial = partial.withColumn("part", F.spark_partition_id() % MERGED_PARTS)
    joined = partial.groupBy("host", "part").applyInPandas(_joined_wrapper, "host string, wrapper string")
    return joined.groupBy("host").applyInPandas(_whole_wrapper, "host string, constants string, links string, wrapper string")


def _extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in filter(len, frames):
        hosts = {h: (json.loads(c), set(json.loads(k))) for h, c, k in frame[["host", "constants", "links"]].drop_duplicates("host").itertuples(index=False)}
        texts = [main_text(page or "", *hosts[host]) for page, host in zip(frame["html"], frame["host"], strict=True)]
        yield pd.DataFrame({"page_id": frame["page_id"], "url": frame["url"], "text": texts, "n_chars": [len(t) for t in texts]})


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars.

    Reads page_id, url and html; other columns are ignored and repeated rows stay.
    Blocks are in page order, one to a line, with single spaces inside. Null or
    empty html gives an empty text. Pages whose url is null or has no host share
    one wrapper.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    wrappers = stored(infer_wrappers(pages), "wrappers").select("host", "constants", "links")
    return pages.join(wrappers, "host").select("page_id", "url", "html", "host", "constants", "links").mapInPandas(
        _extract, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages."""
    return extract_text(read_corpus(spark, folder, "pages"))
