"""The main text of web pages as their maximum-scoring stretch of words.

A page is a sequence of words and tags.  Words score positive and tags
negative; one pass finds the contiguous stretch with the largest sum, which is
the main text.  How much a tag costs is learned from pages that mark their
content with ``<article>`` or ``<main>``: tags that mostly stand outside of it
cost most, and the bounds of a section more than any other.

Elements that never hold main text (menus, headers, footers, sidebars, adverts,
notices, forms, reader comments, scripts, styles), known by their name, role,
class or id, are passed over wherever they stand.  Character references are
decoded, white space within a block becomes one space, and blocks are joined by
line breaks.  Null, empty and textless pages give an empty text; tags left open
and pages cut short are read as far as they go.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_PAGES = 3_000
COST_LEAST, COST_MOST = 0.1, 10.0  # of a tag, in words
SECTION_COST = 200.0
BATCH = 200

SECTIONS = frozenset("article main body html head".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead title tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NOISE = frozenset("""aside button dialog footer form head header iframe menu nav noscript object script select style
    svg template textarea title""".split())
NOISE_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
# Words of a class or id that mark what is not part of an article.
NOISE_NAMES = frozenset("""ad ads advert advertisement advertisements adverts alert banner breadcrumb breadcrumbs
    comment comments consent cookie cookies footer form header masthead menu modal nav navbar navigation newsletter
    notice notices notification pagination popup promo promotion related share sharing sidebar signup social sponsor
    sponsored subscribe toolbar widget""".split())

# Words that say nothing by themselves: with them only, a name keeps its meaning, as in ``site-footer``.
# In ``share-price`` or ``notice-board`` it doesn't.
NEUTRAL_WORDS = frozenset("""area article articles bar block bottom box btn button buttons container desktop fixed global
    google group icon icons inner item items js left link links list media message mobile outer page panel post posts
    primary reader readers right secondary section site slot sticky stories text thread top unit user users wrap wrapper
    zone""".split())

# Every alternative matches wherever it begins, up to the end of a page cut short, so nothing is scanned twice.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(script|style|template|noscript|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)
    |<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?)*+)(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)""", re.S | re.I | re.X)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_NAME_PARTS = re.compile(r"[^a-z]+")


def _is_noise(name: str, attributes: str) -> bool:
    if name in NOISE:
        return True
    if name in SECTIONS or not attributes.strip():
        return False
    for key, *values in _ATTRIBUTE.findall(attributes):
        known = NOISE_ROLES if key.lower() == "role" else NOISE_NAMES
        for own in "".join(values).lower().split():
            words = {w for w in _NAME_PARTS.split(own) if len(w) > 1} - NEUTRAL_WORDS
            if words and words <= known:
                return True
    return False


def read_page(page: str) -> Iterator[tuple[str, str]]:
    """Tags as (name, "") and the texts between them as ("", text), without noise.

    A noise element reaches to its own end tag, whatever it holds.  Where end
    tags of its name are missing, the next article, main part or body ends it too.
    """
    tags: list[tuple[int, int, str, bool]] = []
    open_: list[tuple[str, int]] = []
    depth: Counter[str] = Counter()
    ends: dict[int, int | None] = {}  # of each noise element's tag, the tag that ends it
    unclosed: set[str] = set()
    for i, m in enumerate(_TOKEN.finditer(page)):
        name = (m[3] or "").lower()
        tags.append((m.start(), m.end(), name, not m[2]))
        if not name:
            continue
        if m[2]:
            while depth[name]:
                last, at = open_.pop()
                depth[last] -= 1
                if at in ends:
                    ends[at] = i
                if last == name:
                    break
                unclosed.add(last)
        elif name not in VOID and not m[4].endswith("/"):
            open_.append((name, i))
            depth[name] += 1
            if _is_noise(name, m[4]):
                ends[i] = None
    unclosed.update(name for name, _ in open_)

    at, until, certain = 0, -1, True
    for i, (start, end, name, opens) in enumerate(tags):
        if i > until and start > at:
            yield "", page[at:start]
        at = end
        if i < until:
            if certain or not opens or name not in ("article", "main", "body"):
                continue
            until = -1
        if i in ends:
            until, certain = len(tags) if ends[i] is None else ends[i], name not in unclosed
        elif name:
            yield name, ""
    if until < len(tags) and at < len(page):
        yield "", page[at:]


def tag_counts(page: str) -> Counter[tuple[str, bool]]:
    """How often each tag stands inside and outside the marked content; nothing for pages without one."""
    if len(re.findall(r"<(?:article|main)\b", page, re.I)) != 1:
        return Counter()
    counts: Counter[tuple[str, bool]] = Counter()
    inside = False
    for name, _ in read_page(page):
        if name in ("article", "main"):
            inside = not inside
        elif name:
            counts[name, inside] += 1
    return counts


def tag_costs(counts: Mapping[tuple[str, bool], int]) -> dict[str, float]:
    """What each tag costs, from its counts inside and outside of marked content."""
    total = [1 + sum(n for (_, i), n in counts.items() if i == inside) for inside in (False, True)]
    costs = {}
    for name in {name for name, _ in counts}:
        out, own = ((counts.get((name, i), 0) + 0.5) / total[i] for i in (False, True))
        costs[name] = float(np.clip(np.log(out / own), COST_LEAST, COST_MOST))
    return costs


def main_text(page: str | None, costs: Mapping[str, float]) -> str:
    """The text of the best stretch of a page, its blocks on lines of their own."""
    tokens = list(read_page(page or ""))
    best = total = 0.0
    start = best_start = best_end = 0
    for i, (name, text) in enumerate(tokens):
        total += len(text.split()) if not name else -(SECTION_COST if name in SECTIONS else costs.get(name, 1.0))
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, best_start, best_end = total, start, i + 1
    blocks: list[list[str]] = [[]]
    for name, text in tokens[best_start:best_end]:
        if not name:
            blocks[-1].append(text)
        elif name in BLOCKS:
            blocks.append([])
        elif name == "br":
            blocks[-1].append(" ")
    lines = (" ".join(html.unescape("".join(b)).split()) for b in blocks)
    return "\n".join(line for line in lines if line)


def fit(pages: DataFrame, html_col: str = "html") -> dict[str, float]:
    """Tag costs from about ``SAMPLE_PAGES`` pages, drawn by a hash of their content."""
    share = min(1.0, SAMPLE_PAGES / max(1, pages.count()))

    def count(batches):
        counts: Counter[tuple[str, bool]] = Counter()
        for batch in batches:
            for page in batch.column(0).to_pylist():
                counts.update(tag_counts(page))
        if counts:
            names, inside = zip(*counts)
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(inside), pa.array(counts.values(), pa.int64())],
                                             ["name", "inside", "n"])

    rows = pages.select(F.col(html_col).alias("html")).filter("html IS NOT NULL") \
        .filter(F.pmod(F.xxhash64("html"), F.lit(1_000_003)) < share * 1_000_003) \
        .mapInArrow(count, "name string, inside boolean, n long").groupBy("name", "inside").agg(F.sum("n").alias("n")) \
        .orderBy(F.desc("n"), "name").limit(1000).collect()  # names can be invented; rare ones teach nothing
    return tag_costs({(r["name"], r["inside"]): r["n"] for r in rows})


def extract_main_text(pages: DataFrame, costs: Mapping[str, float], html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with its main text in ``text`` in place of the HTML."""
    others = [c for c in pages.columns if c not in (html_col, text_col)]
    rows = pages.select(*others, F.col(html_col).alias("_html"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]]

    def run(batches):
        for batch in batches:
            for lo in range(0, len(batch), BATCH):
                part = batch.slice(lo, BATCH)
                texts = [main_text(p, costs) for p in part.column("_html").to_pylist()]
                yield part.drop_columns(["_html"]).append_column("_text", pa.array(texts, pa.string()))

    return rows.mapInArrow(run, ", ".join([*fields, "_text string"])).withColumnRenamed("_text", text_col)
