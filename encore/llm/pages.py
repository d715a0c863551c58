"""Main text of web pages by tag-path ratios.

Each text of a page has a path of tags from the root.  Length and punctuation are
summed by path, smoothed along the path towards the root, fused into one figure
and cut at a share of the best.  The paths that pass have an innermost common
element.  The article or main element around it is the article, and its texts are
kept, short ones too, but for paths that hold nothing but lists of links.  Where there is none, a headline or text that stands
beside the common element belongs to the article as well, unless it is mostly links.
Elements that never hold article text, such as menus and scripts, take no part.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from encore.llm.texts import with_columns

# Share of the best path's figure that a path needs.
LEAST = 0.2
# Elements on a path.  Those nested deeper share the path of the last one, as browsers do
# it, so a page of unclosed tags takes time in proportion to its length.
DEEPEST = 512

# In a list of links, their text is more than this many times the text beside them.
LINKED = 4

# Elements whose source is not markup, and those that only hold page furniture.
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp", "template"}
_FURNITURE = {"head", "nav", "footer", "aside", "form", "button", "select", "svg", "menu", "dialog"} | _RAW
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# A new element of the first kind ends an open one of the second.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_KEEPS_PARAGRAPH = _INLINE | _EMPTY - {"hr"} | _RAW
# Words in class, id or role that mark furniture: surely if a name has no others, else if the element is mostly links.
_MARKS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo related share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split())
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_STOPS = re.compile(r"[.,;:!?…。，、！？]")
_SENTENCE = re.compile(r"""[.!?…]["'”’)]*(?:\s|$)|[。！？]""")
_NO_LETTERS = re.compile(r"[\W_]+")
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_CONTAINERS = {"div", "section", "ul", "ol", "dl", "table", "center", "details"}
_NEVER_MARKED = {"html", "body", "main", "article"} | _HEADINGS


def _texts(page: str):
    """Path, numbers of the elements on it, block number and source of every text outside furniture, in page order."""
    # Tag, whether in furniture, path and numbers of the elements around a text.
    stack: list[tuple[str, bool, tuple[str, ...], tuple[int, ...]]] = [("", False, (), ())]
    opened: Counter[str] = Counter()

    def close(k: int) -> None:
        opened.subtract(s[0] for s in stack[k:])
        del stack[k:]

    block = at = 0
    while at < len(page):
        tag = page.find("<", at)
        tag = len(page) if tag < 0 else tag
        _, outside, path, elements = stack[-1]
        if tag > at and not outside:
            yield path, elements, block, page[at:tag]
        if tag == len(page):
            return
        if page.startswith("<!--", tag):
            end = page.find("-->", tag + 4)
            at = len(page) if end < 0 else end + 3
            continue
        m = _TAG.match(page, tag)
        if not m:
            end = page.find(">", tag)
            if page[tag + 1 : tag + 2] in ("!", "?", "/") and end >= 0:
                at = end + 1
            elif re.match("</?[a-zA-Z!]", page[tag : tag + 3]):
                return  # the page breaks off inside a tag
            else:
                if not outside:
                    yield path, elements, block, "&lt;"
                at = tag + 1
            continue
        at, name = m.end(), m[2].lower()
        block += name not in _INLINE
        if name == "br" and not outside:
            yield path, elements, block, " "
        if m[1]:
            if opened[name] > 0:
                close(next(k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name))
            continue
        if name in _EMPTY or m[3].endswith("/") and name not in _RAW:
            continue
        ended = _ENDS.get(name, set()) if name in _KEEPS_PARAGRAPH or name in _ENDS else {"p"}
        if any(opened[x] > 0 for x in ended):
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] in ended:
                    close(k)
                    break
                if stack[k][0] not in _INLINE and stack[k][0] != "p":
                    break
        marks = " ".join(sorted({w for v in _NAMED.findall(m[3]) for w in re.split("[^a-z0-9]+", "".join(v).lower()) if w}))
        own = name in _FURNITURE or name == "header" and not (opened["article"] > 0 or opened["main"] > 0)
        own = own or name not in _NEVER_MARKED and any(
            w and _MARKS.issuperset(w) for v in _NAMED.findall(m[3]) for n in "".join(v).lower().split()
            for w in [[x for x in re.split("[^a-z0-9]+", n) if x]])
        _, outside, path, elements = stack[-1]
        if len(path) < DEEPEST:
            path, elements = (*path, f"{name} {marks}"), (*elements, at)
        stack.append((name, own or outside, path, elements))
        opened[name] += 1
        if name in _RAW:
            end = re.compile(f"</{re.escape(name)}", re.I).search(page, at)
            at = end.start() if end else len(page)


def _without_links(found: list) -> list:
    """``found`` without the elements that have a furniture word in a name and are mostly links."""
    # That a link is one says nothing about it, so it needs a marked element around it.
    marked = {name: name.split()[0] not in _NEVER_MARKED | {"a"} and not _MARKS.isdisjoint(name.split()[1:])
              for name in {name for path, *_ in found for name in path}}
    if not any(marked.values()):
        return found
    size: dict[int, int] = defaultdict(int)
    for path, elements, _, text in found:
        n = len(text.strip())
        n = -n if any(name.startswith("a ") for name in path) else n
        for name, element in zip(path, elements):
            if marked[name]:
                size[element] += n
    return [x for x in found if not any(size.get(element, 0) < 0 for element in x[1])]


def _beside(found, root: tuple[str, ...], within: int) -> set[int]:
    """Places in ``found`` of the article's texts that stand outside ``root``, but in its first ``within`` elements.

    They reach from the first heading or sentence to the last.  Elements that are
    mostly links, copyright lines and other articles are left out.
    """
    groups: dict[tuple, list[int]] = defaultdict(list)
    for k, (path, elements, block, text) in enumerate(found):
        if text.strip() and path[:within] == root[:within]:
            shared = next((d for d, (a, b) in enumerate(zip(path, root)) if a != b), min(len(path), len(root)))
            beside = elements[: shared + 1] if len(path) > shared else (*elements, -block)
            groups[() if shared == len(root) else beside].append(k)
    reach, kept = groups.pop((), []), []
    for group in groups.values():
        size = linked = 0
        said = other = False
        for k in group:
            path, _, _, text = found[k]
            tags = {name.split()[0] for name in path}
            size += len(text.strip())
            linked += len(text.strip()) * ("a" in tags and "h1" not in tags)
            said |= bool(tags & _HEADINGS or _SENTENCE.search(text))
            other |= "©" in text or "article" in tags and root[-1].split()[0] == "article"
        if 2 * linked <= size and not other:
            kept += group
            reach = reach + group if said else reach
    return {k for k in kept if min(reach) <= k <= max(reach)}


def _menus(found: list, depth: int) -> set[tuple[str, ...]]:
    """Paths of more than ``depth`` elements whose texts, summed over the page, are only a list of links.

    Such a path has two links or more, no sentence, and next to no text beside the links.
    """
    texts: dict[tuple, list] = defaultdict(list)
    for path, elements, _, text in found:
        texts[path].append((elements, text))
    linked: dict[tuple, set[int]] = defaultdict(set)
    size: dict[tuple, int] = defaultdict(int)
    said: set[tuple] = set()
    for path, own in texts.items():
        tags = [name.split()[0] for name in path]
        around = [k for k in range(depth, len(path)) if tags[k] in _CONTAINERS]
        if not around:
            continue
        link = tags.index("a") if "a" in tags else -1
        n = len(_NO_LETTERS.sub("", "".join(text for _, text in own)))
        sentence = link < 0 and n and not _HEADINGS.isdisjoint(tags) or any(_SENTENCE.search(text) for _, text in own)
        for k in around:
            size[path[: k + 1]] += n if link > k else -LINKED * n
            if link > k:
                linked[path[: k + 1]].update(elements[link] for elements, _ in own)
            if sentence:
                said.add(path[: k + 1])
    return {p for p, links in linked.items() if len(links) > 1 and size[p] > 0 and p not in said}


def main_text(page: str | None) -> str:
    """Article text of a page: one line for each block, white space joined; empty if there is none."""
    found = [(*place, entities.unescape(source)) for *place, source in _texts(page or "")]
    found = _without_links(found)
    length: dict = defaultdict(float)
    for path, _, _, text in found:
        size = len("".join(text.split()))
        # Each element on the way gets half of what the one inside it gets.
        for depth in range(len(path), max(len(path) - 4, -1), -1):
            length[path[:depth], "size"] += size / 2 ** (len(path) - depth)
            length[path[:depth], "stops"] += len(_STOPS.findall(text)) / 2 ** (len(path) - depth)
    paths = {path for path, _, _, text in found if text.strip()}
    if not paths:
        return ""
    figure = {p: length[p, "size"] * (1 + length[p, "stops"]) for p in paths}
    best = [p for p in paths if figure[p] >= LEAST * max(figure.values())]
    root = best[0]
    for p in best:
        while p[: len(root)] != root:
            root = root[:-1]
    while root and root[-1].split()[0] in _INLINE | _HEADINGS | {"p", "li", "ul", "ol", "blockquote", "pre", "td", "tr"}:
        root = root[:-1]
    tags = [name.split()[0] for name in root]
    around = [tags.index(tag) + 1 for tag in ("article", "main") if tag in tags]
    root = root[: around[0]] if around else root
    beside = _beside(found, root, min(around, default=0)) if root else set()
    menus = _menus([x for x in found if x[0][: len(root)] == root], len(root))
    blocks: dict[int, list[str]] = defaultdict(list)
    for k, (path, _, block, text) in enumerate(found):
        inside = path[: len(root)] == root and not (menus and any(path[:d] in menus for d in range(len(root) + 1, len(path) + 1)))
        if inside or k in beside:
            blocks[block].append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_text(pages: DataFrame) -> DataFrame:
    """Add the main ``text`` of each row's whole ``html``; a null page has an empty one."""
    def compute(sources):
        return [pa.array([main_text(x.as_py()) for x in sources], pa.string())]

    return with_columns(pages, [StructField("text", StringType())], lambda: compute, "html",
                        [c for c in pages.columns if c != "html"])


def page_texts(spark, data_dir: str) -> DataFrame:
    """Main text of every row of the ``pages`` table."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
