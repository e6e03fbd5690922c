"""Main text of web pages by wrappers inferred for each host.

A page is a sequence of text slots, each named by the elements around it.
Repeated runs of slots are folded into groups.  The sequences of one host are
then aligned one after another: slots in both stay, others become optional.
What results is a regular expression without alternatives that fits all pages
of the host, for example ``nav.li+ div:ad? article.h1 article.p+ footer``.

The expression chooses the text.  Its slots in the article are extracted, or all
slots where a page has none there.  Slots named as parts of the page's frame are
left out, and so are links that repeat outside an article, which are menus
whatever their element is called.  Without an article, slots that say the same on
every page are left out too, unless they hold most of a page's text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.catalog import table
from kedai.llm.frames import Scratch
from kedai.llm.revisits import canonical_url

TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|iframe|textarea|select|button|title)\b.*?(?:</\1\s*>|$)"
                   r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:=\s*(?:\"[^\"]*\"|'[^']*'|[^\s<>\"'][^\s<>]*)|[^<>])*+)>|<[!?][^>]*>", re.S | re.I)
ATTRIBUTE = re.compile(r"([^\s\"'<>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>][^\s>]*)))?")
NAMING = frozenset(["class", "id", "role"])
#: Words that make a class say what a page has or lacks, as in ``no-sidebar``; other compounds name a part, as in ``site-footer``.
STATES = frozenset("has is no not with without".split())
#: Elements inside a line of text; all others begin and end blocks.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSES_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
FRAME_TAGS = frozenset("nav footer aside form menu dialog".split())
FRAME_NAMES = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies "
                        "footer hidden menu nav navbar navigation newsletter notice notices popup promo related replies share sharing sidebar social sponsor "
                        "sponsored subscribe widget".split())
ARTICLE = frozenset(["article", "main"])
#: Pages from which on an unchanging text counts as part of the frame.
LEAST_PAGES = 3


def names_of(attributes: str) -> list[str]:
    """The words that name an element: those of its class, id and role, and ``hidden`` where it has that attribute."""
    out: set[str] = set()
    for key, *values in ATTRIBUTE.findall(attributes):
        if key.lower() == "hidden":
            out.add("hidden")
        elif key.lower() in NAMING:
            for token in "".join(values).lower().split():
                words = re.findall("[a-z]+", token)
                out.update(["-".join(words)] if STATES & set(words) else words)
    return sorted(out)


def slots(page: str | None) -> list[tuple[str, str]]:
    """The text blocks of a page in order, each with the name of its slot.

    The name of a block that is one link ends in ``link``, that of several links in ``links``.
    """
    out: list[tuple[str, str]] = []
    stack: list[str] = []
    parts: list[str] = []
    links, in_link, plain = 0, False, False

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            out.append((".".join(stack + ([] if plain or not links else ["links" if links > 1 else "link"])), text))
        parts.clear()
    at, page = 0, page or ""
    for m in TOKEN.finditer(page):
        parts.append(page[at:m.start()])
        plain |= not in_link and not parts[-1].isspace() and parts[-1] != ""
        at, name = m.end(), (m[3] or "").lower()
        if name == "a":
            in_link = not m[2] and "href" in m[4].lower()
            links += in_link
        if name == "br":
            parts.append(" ")
        if not name or name in INLINE:
            continue
        end_block()
        # A link that is never closed ends with the element around it.
        in_link &= not m[2]
        links, plain = int(in_link), False
        if m[2]:
            places = [i for i, x in enumerate(stack) if x.split(":")[0] == name]
            if places:
                del stack[places[-1]:]
        else:
            last = stack[-1].split(":")[0] if stack else ""
            if last == "p" and name in CLOSES_PARAGRAPH or last == name and name in ("li", "dt", "dd", "tr", "td", "th", "option"):
                stack.pop()
            if name not in VOID and name not in ("html", "head", "body") and not m[4].endswith("/"):
                stack.append(":".join([name, *names_of(m[4])]))
    parts.append(page[at:])
    plain |= not in_link and page[at:].strip() != ""
    end_block()
    return out


def fold(names: list[str]) -> list[str]:
    """``names`` with runs of a repeated group, of up to four slots, written once and marked ``+``."""
    for width in range(1, 5):
        out: list[str] = []
        i = 0
        while i < len(names):
            group, n = names[i:i + width], 1
            while len(group) == width and names[i + n * width:i + (n + 1) * width] == group:
                n += 1
            out += [g.rstrip("+") + "+" for g in group] if n > 1 else names[i:i + 1]
            i += n * width if n > 1 else 1
        names = out
    return names


def align(one: list[str], two: list[str]) -> list[str]:
    """The expression that fits what either of two fits; ``?`` marks optional and ``*`` optional repeated slots."""
    bare = [[s.rstrip("+?*") for s in x] for x in (one, two)]
    out: list[str] = []

    def mark(name: str, marks: str) -> str:
        many, maybe = set(marks) & set("+*"), set(marks) & set("?*")
        return name + ("*" if many and maybe else "+" if many else "?" if maybe else "")
    for kind, a, b, c, d in SequenceMatcher(None, *bare, autojunk=False).get_opcodes():
        if kind == "equal":
            out += [mark(n, x[len(n):] + y[len(n):]) for n, x, y in zip(bare[0][a:b], one[a:b], two[c:d], strict=True)]
        else:
            out += [mark(n, x[len(n):] + "?") for n, x in zip(bare[0][a:b] + bare[1][c:d], one[a:b] + two[c:d], strict=True)]
    return fold(out) if len(out) > len(one) else out


def is_frame(slot: str) -> bool:
    """Whether a slot lies in a menu, header, footer, sidebar, notice, advert, form or comments."""
    inside = False
    for element in slot.split("."):
        name, *words = element.split(":")
        if name in FRAME_TAGS or FRAME_NAMES & set(words) or name == "header" and not inside:
            return True
        inside |= name in ARTICLE or "main" in words
    return False


def in_article(slot: str) -> bool:
    return any(e.split(":")[0] in ARTICLE or "main" in e.split(":")[1:] for e in slot.split("."))


def content_slots(wrapper: str) -> tuple[set[str], set[str]]:
    """The slots of an expression that hold content: those in the article, and all of them."""
    menus, body = set(), set()
    for slot in wrapper.split("\n"):
        name = slot.rstrip("+?*")
        kind = name.rsplit(".", 1)[-1]
        if (kind == "links" or kind == "link" and slot[-1] in "+*") and not any(e.split(":")[0] == "article" for e in name.split(".")):
            menus.add(name)
        elif not is_frame(name):
            body.add(name)
    body -= menus
    return {s for s in body if in_article(s)}, body


def chosen_text(found: list[tuple[str, str]], article: set[str], body: set[str], fixed: set[str]) -> str:
    """The main text among the blocks of a page, by what ``content_slots`` chose and the host's ``fixed`` slots."""
    if taken := [t for s, t in found if s in article]:
        return "\n".join(taken)
    taken = [t for s, t in found if s in body]
    fresh = [t for s, t in found if s in body and s not in fixed]
    # Where most of the text never changes, the pages are versions of one text.
    return "\n".join(fresh if 2 * sum(map(len, fresh)) > sum(map(len, taken)) else taken)


def infer_wrappers(pages: DataFrame, scratch: Scratch) -> DataFrame:
    """``host, wrapper, fixed``: the expression of each host, and its slots that say the same on every page."""
    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(h, slots(p)) for h, p in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True)]
            said = []
            for _, found in rows:
                own: dict[str, list[str]] = {}
                for name, text in found:
                    own.setdefault(name, []).append(text)
                said.append([{"slot": k, "text": "\n".join(v)} for k, v in own.items() if not in_article(k)])
            kind = pa.list_(pa.struct([("slot", pa.string()), ("text", pa.string())]))
            yield pa.RecordBatch.from_pydict({"host": pa.array([h for h, _ in rows], pa.string()), "pattern": ["\n".join(fold([n for n, _ in f])) for _, f in rows], "said": pa.array(said, kind)})
    seen = pages.mapInArrow(outline, "host string, pattern string, said array<struct<slot:string,text:string>>")
    seen = scratch.keep(seen.select("host", "pattern", F.transform("said", lambda s: F.struct(s["slot"].alias("slot"), F.xxhash64(s["text"]).alias("text"))).alias("said")))

    def merged(rows: pd.DataFrame) -> pd.DataFrame:
        whole: list[str] | None = None
        for pattern in sorted(rows["pattern"]):
            whole = pattern.split("\n") if whole is None else align(whole, pattern.split("\n"))
        return pd.DataFrame({"host": [rows["host"].iloc[0]], "pattern": ["\n".join(whole or [])]})
    patterns = seen.select("host", "pattern").distinct()
    lanes = patterns.groupBy("host", F.pmod(F.xxhash64("pattern"), F.lit(64))).applyInPandas(merged, "host string, pattern string")
    wrappers = lanes.groupBy("host").applyInPandas(merged, "host string, pattern string")
    said = seen.select("host", F.explode("said").alias("s")).groupBy("host", "s.slot")
    fixed = said.agg(F.min("s.text").alias("a"), F.max("s.text").alias("b"), F.count("*").alias("n")).where(f"a = b and n >= {LEAST_PAGES}")
    fixed = fixed.groupBy("host").agg(F.collect_set("slot").alias("fixed"))
    return wrappers.join(fixed, "host", "left").select("host", F.col("pattern").alias("wrapper"), "fixed")


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` (with url and html) with ``main_text``, blocks joined by line feeds, and the host's ``wrapper``.

    Null pages are empty and have an empty text.  Pages without URL form a host.
    """
    own = pages.columns
    pages = pages.select(F.struct(*(c for c in own if c != "html")).alias("row"), F.coalesce(F.regexp_extract(canonical_url(F.col("url")), "^[^/?]*", 0), F.lit("")).alias("host"), "html")
    with Scratch(pages.sparkSession, "wrappers") as scratch:
        wrappers = scratch.keep(infer_wrappers(pages.select("host", "html"), scratch), result=True)

    def main_text(pages: pa.Array, wrappers: pa.Array, fixed: pa.Array) -> pa.Array:
        out, chosen = [], {}
        for page, wrapper, same in zip(pages.to_pylist(), wrappers.to_pylist(), fixed.to_pylist(), strict=True):
            if wrapper not in chosen:
                chosen[wrapper] = content_slots(wrapper or "")
            out.append(chosen_text(slots(page), *chosen[wrapper], set(same or ())))
        return pa.array(out, pa.string())
    joined = pages.join(wrappers, "host", "left")
    made = joined.withColumn("main_text", F.arrow_udf(main_text, "string")("html", "wrapper", "fixed"))
    return made.select(*(F.col("row")[c].alias(c) if c != "html" else F.col("html") for c in own), "main_text", "wrapper")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    made = extract_text(table(spark, root, "pages").select("page_id", "url", "html"))
    return made.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
