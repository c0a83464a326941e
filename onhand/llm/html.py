"""Main text of web pages, found with container paths that the pages of a host agree on."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from html import unescape
from itertools import accumulate
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onhand.session import new_run_dir
from onhand.sources.tables import read_table

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)"""
                    r"""((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*(?:>|\Z))|<[!?][^>]*(?:>|\Z)""",
                    re.S)
ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
# Elements whose content is no text of the article.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
ASIDE = {"head", "nav", "footer", "aside", "form", "button", "select", "svg", "menu", "dialog",
         "object", "canvas", "audio", "video"}
# Words of a class, id or role that mark such content.
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies disqus footer header login menu "
    "modal nav navbar navigation newsletter notice notices notification pagination popup promo "
    "promotion related replies reply respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe subscription toolbar widget widgets".split())
# Of these, the words of readers' replies, which can be longer than the article.
REPLY_WORDS = {"comment", "comments", "disqus", "replies", "reply", "respond"}
# Words that say what a part of a page is like, not what it holds: "ad-box" is an ad, "menu-price" a price.
SHAPE_WORDS = set("area bar block body bottom box button buttons column container content form inner item "
                  "items left link links list outer panel right section slot text title top unit wrap "
                  "wrapper".split())
CONTAINERS = {"html", "body", "main", "article", "section", "div", "td", "table", "center"}
BLOCKS = CONTAINERS | set(
    "address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "header hr li ol p pre summary tbody tfoot th thead tr ul".split())
CELLS = {"td", "th"}
SENTENCE = re.compile(r"[.!?\u2026\u3002\uff01\uff1f]")
RUNNING = 80             # characters of a block with a sentence end that make it running text
MOST = 0.5               # score from which a container can hold a page's article
ARTICLE_WORDS = set("article body content entry main post story text".split())


def _words(value: str) -> set[str]:
    return set(re.findall(r"[a-z]+", value.lower()))


def _is_aside(names: str) -> bool:
    """Whether a class, id or role names an aside itself and not only something to do with one."""
    for name in names.lower().split():
        words = re.findall(r"[a-z]+", name)
        while len(words) > 1 and words[-1] in SHAPE_WORDS:
            words.pop()
        if words and words[-1] in ASIDE_WORDS:
            return True
    return False


def page_blocks(html: str, forms: bool = False,
                kept: frozenset[int] = frozenset()) -> tuple[list[str], list[tuple]]:
    """The text blocks of a page, and its containers as (path, first block, end, weight).

    Content beside the article is left out. An element that only its name marks as such stays if
    it holds the page's main element or its only article, or most of the text and no such element
    is elsewhere. So does a part of the article whose name only mentions an aside, like "menu-price",
    unless it is mostly links. ``kept`` has the places of those elements once they are known. A path
    names each enclosing container with its class, digits made alike, so the pages of one template
    share it.
    """
    blocks: list[str] = []
    words: list[str] = []
    found: list[tuple] = []
    stack: list[list] = []    # [tag, path, first block, weight, outside the article?, named so]
    outside = 0
    # Characters, main and article elements so far, all without what its tag marks as an aside.
    seen, hard, link = {"text": 0, "links": 0, "main": 0, "article": 0}, 0, False
    named: list[tuple] = []          # place, replies?, mention?, and what of ``seen`` the element holds

    def flush() -> None:
        text = " ".join("".join(words).split())
        if text:
            blocks.append(text)
        words.clear()

    def close(keep: int) -> None:
        nonlocal outside, hard
        while len(stack) > keep:
            tag, path, first, weight, aside, mark = stack.pop()
            outside -= aside
            hard -= aside and mark is None
            if mark:
                place, replies, mention, before = mark
                named.append((place, replies, mention, {k: seen[k] - before[k] for k in seen}))
            if path and len(blocks) > first:
                found.append((path, first, len(blocks), weight))

    at = 0
    while at < len(html):
        mark = MARKUP.search(html, at)
        end = mark.start() if mark else len(html)
        if end > at and not outside:
            words.append(unescape(html[at:end]))
        if end > at and not hard:
            size = len(html[at:end].strip())
            seen["text"] += size
            seen["links"] += size * link
        if not mark:
            break
        at = mark.end()
        closing, tag = mark[1], (mark[2] or "").lower()
        if tag == "br":
            words.append(" ")
        if tag == "a":
            link = not closing
        if not tag:
            continue
        if not closing and tag in RAW:
            stop = re.compile(rf"</{tag}\s*>|\Z", re.I).search(html, at)
            at = stop.end()
            continue
        if tag in BLOCKS or tag in ASIDE:
            flush()
            if not closing:
                # The end tags of paragraphs and cells may be left out.
                ended = CELLS if tag in CELLS or tag in ("tr", "tbody", "tfoot") else {"p"}
                scope = {"table"} if ended is CELLS else CONTAINERS
                for level in range(len(stack) - 1, -1, -1):
                    if stack[level][0] in ended:
                        close(level)
                    if level >= len(stack) or stack[level][0] in scope:
                        break
        if tag not in CONTAINERS and tag not in ASIDE and tag not in ("ul", "ol", "p", "header",
                                                                      "span", "dl"):
            continue
        if closing:
            level = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if level is not None:
                close(level)
            continue
        attrs = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(mark[3] or "")}
        label = f"{attrs.get('class', '')} {attrs.get('id', '')}"
        inside = any(s[0] in ("article", "main") for s in stack)
        aside = (tag in ASIDE and not (forms and tag == "form")) or tag == "header" and not inside
        mark = None
        if not aside and tag not in ("html", "body", "article", "main") and at not in kept:
            marked = re.sub(r"\b(?:no|has|with|without)-[\w-]+", " ", label)
            marked = f"{marked} {attrs.get('role', '')}"
            names = ASIDE_WORDS & _words(marked)
            if names:
                mention = inside and not names & REPLY_WORDS and not _is_aside(marked)
                aside, mark = True, (at, bool(names & REPLY_WORDS), mention, dict(seen))
        if tag in ("main", "article") and not hard:
            seen[tag] += 1
        if not aside and tag not in CONTAINERS:
            continue
        name = re.sub(r"\d+", "0", ".".join([tag, *attrs.get("class", "").split()]))
        above = next((s[1] for s in reversed(stack) if s[1]), "")
        weight = (1.5 if tag in ("article", "main") else 0.6 if tag in ("html", "body")
                  else 1.3 if ARTICLE_WORDS & _words(label) else 1.0)
        stack.append([tag, f"{above}>{name}" if not aside else "", len(blocks), weight, aside, mark])
        outside += aside
        hard += aside and mark is None
    flush()
    close(0)
    wrappers = frozenset(
        place for place, replies, mention, held in named
        if held["main"] or mention and held["text"] > 2 * held["links"] or not replies and held["article"] == seen["article"] and not seen["main"]
        and (held["article"] == 1 or 2 * held["text"] > seen["text"]))
    if wrappers:
        return page_blocks(html, forms, kept | wrappers)
    return blocks, found


def container_scores(blocks: list[str], found: list[tuple]) -> dict[str, float]:
    """For each path its share of the page's text, times how much its name suggests an article."""
    sizes = [len(b) for b in blocks]
    scores: dict[str, float] = {}
    for path, first, end, weight in found:
        scores[path] = scores.get(path, 0.0) + weight * sum(sizes[first:end]) / sum(sizes)
    return scores


def _best(scores: dict[str, float]) -> str | None:
    return max(scores, key=lambda p: (round(scores[p], 6), p.count(">"), p), default=None)


def _neighbours(blocks: list[str], found: list[tuple], path: str, held: set[int]) -> set[int]:
    """Blocks of the containers with running text that stand side by side with those at ``path``."""
    spans: dict[str, set[int]] = {}
    for p, first, end, _ in found:
        if path.startswith(f"{p}>"):
            spans.setdefault(p, set()).update(range(first, end))
    # A wrapper that holds nothing else stands for what it wraps.
    outer = min((p for p, span in spans.items() if span == held), key=len, default=path)
    above = outer.rpartition(">")[0]
    return {i for p, first, end, _ in found
            if p != outer and p.rpartition(">")[0] == above and held.isdisjoint(range(first, end))
            and any(len(b) >= RUNNING and SENTENCE.search(b) for b in blocks[first:end])
            for i in range(first, end)}


def main_text(html: str | None, path: str | None, beside: Collection[str] = (),
              fixed: Collection[str] = ()) -> str:
    """Text of the containers at ``path``, or at the page's own best path where it has none.

    Another container that holds most of the page's text, and twice what ``path`` holds, is used
    instead, unless it is one of those that are known to stand ``beside`` the article. Containers with
    running text next to the chosen ones belong to the article too, unless they stand ``beside`` it or
    are ``fixed``, the same on every page.
    """
    blocks, found = page_blocks(html or "")
    if not blocks and html and "<form" in html.lower():
        blocks, found = page_blocks(html, forms=True)
    scores = container_scores(blocks, found)
    if path not in scores:
        path = _best(scores)
    else:
        # Containers around the article hold its text too and say nothing against it.
        other = _best({p: s for p, s in scores.items() if not path.startswith(f"{p}>")})
        if scores[other] >= max(MOST, 2 * scores[path]) and other not in beside:
            path = other
    if path is None:
        return "\n".join(blocks)
    held = {i for p, first, end, _ in found if p == path for i in range(first, end)}
    others = [f for f in found if f[0] not in beside and f[0] not in fixed]
    return "\n".join(blocks[i] for i in sorted(held | _neighbours(blocks, others, path, held)))


def host_of(url):
    """Lower-case host of a URL column, without ``www.``; null where there is none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/@?#]*@)?(?:www\.)?([^/:?#]+)",
                            1)
    return F.when(host != "", host)


def host_paths(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The container path that wins the vote of each host's pages: (host, path, beside, fixed).

    ``beside`` lists containers that hold most of the text on some page, but not on average over
    the pages that have them, such as a side box next to a short article. ``fixed`` lists those with
    the same text on all of several pages, on a host whose pages differ. Every page gives each of its
    paths its score. Scores are summed per batch and then per host and path before they meet, so a
    host with most pages is no larger than another.
    """
    fields = pa.schema([("host", pa.string()), ("path", pa.string()), ("score", pa.float64()), ("pages", pa.int64()),
                        ("most", pa.float64()), ("low", pa.int64()), ("high", pa.int64())])

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total: dict[tuple[str, str], tuple[float, int, float, int, int]] = {}
            for host, html in zip(batch[0].to_pylist(), batch[1]):
                blocks, found = page_blocks(html.as_py() or "")
                sums = [0, *accumulate(crc32(b.encode(errors="replace")) for b in blocks)]
                texts: dict[str, int] = {}
                for path, first, end, _ in found:
                    texts[path] = texts.get(path, 0) + sums[end] - sums[first]
                for path, score in container_scores(blocks, found).items():
                    text = texts[path]
                    held, n, most, low, high = total.get((host, path), (0.0, 0, 0.0, text, text))
                    total[host, path] = held + score, n + 1, max(most, score), min(low, text), max(high, text)
            yield pa.RecordBatch.from_pylist(
                [dict(zip(fields.names, (*key, *value))) for key, value in total.items()], fields)

    voted = (pages.select(host_of(F.col(url_col)).alias("host"), html_col)
             .where("host is not null").mapInArrow(
                 votes, "host string, path string, score double, pages long, most double, low long, high long"))
    depth = F.size(F.split("path", ">"))
    small = (F.col("most") >= MOST) & (F.col("score") < MOST * F.col("pages"))
    same = F.col("low") == F.col("high")
    return (voted.groupBy("host", "path").agg(
                F.round(F.sum("score"), 6).alias("score"), F.sum("pages").alias("pages"),
                F.max("most").alias("most"), F.min("low").alias("low"), F.max("high").alias("high"))
            .groupBy("host").agg(F.max_by("path", F.struct("score", depth, "path")).alias("path"),
                                 F.collect_list(F.when(small, F.col("path"))).alias("beside"),
                                 F.collect_list(F.when(same & (F.col("pages") > 1), F.col("path"))).alias("fixed"),
                                 F.max(~same).alias("differ"))
            .select("host", "path", "beside", F.when(F.col("differ"), F.col("fixed")).alias("fixed")))


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with a column ``text`` (replaced if there) in place of the html.

    Blocks of the article are joined by a line end, with white space inside a block made one
    space. Null, empty and article-less html gives ''. Pages without a host, or whose html
    lacks the host's winning container or has its article in another, use their own best one.
    """
    spark = pages.sparkSession
    path = new_run_dir(spark, "host-paths")
    # Written first, so that the planner knows its size when it chooses the join.
    host_paths(pages, url_col, html_col).write.parquet(path)
    winners = spark.read.parquet(path).select(F.col("host").alias("__host"),
                                              F.col("path").alias("__path"),
                                              F.col("beside").alias("__beside"),
                                              F.col("fixed").alias("__fixed"))

    @F.pandas_udf("string")
    def extract(html: pd.Series, path: pd.Series, beside: pd.Series, fixed: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, p, () if b is None else b, () if f is None else f)
                          for h, p, b, f in zip(html, path, beside, fixed)], dtype=object)

    joined = pages.join(winners, host_of(pages[url_col]) == F.col("__host"), "left")
    return joined.withColumn("text", extract(html_col, "__path", "__beside", "__fixed")).drop(
        html_col, "__host", "__path", "__beside", "__fixed")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text",
                                      F.char_length("text").cast("long").alias("n_chars"))
