"""Main text of web pages, found by a recurrent model that reads a page's blocks in order.

A page is cut into leaf blocks: runs of text between block-level tags.  The model sees, for every block, the tags,
classes and ids around it, its words, its length and its links, and labels it with the whole page in view.  It is
trained on page layouts composed from the pages' own words; ``SAMPLE_PAGES`` pages supply them.

Character references are decoded, white space inside a block becomes one blank, and blocks are joined by a line
break.  Null and empty pages give an empty text.  Markup that is cut off or never closed still gives its text.
Each row gives one result; extra columns are ignored.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodwise.llm.block_model import Block, BlockLabeller, features, layouts
from periodwise.session import ship_package

SAMPLE_PAGES = 50
PAGES_AT_ONCE = 64
#: elements around a block that the model is shown
DEEPEST = 64

#: elements whose text is never shown as such; those of the second kind may close themselves
HIDDEN = "script|style|noscript|template|textarea|iframe|object"
HIDDEN_XML = "svg|annotation-xml|annotation"
#: elements that stand within a line of text
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr "
    # formulas
    "maction math menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms "
    "mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split()
)
#: elements that never hold text
EMPTY = frozenset("area base col embed hr input link meta param source track".split())
#: an open element of the first kind ends where one of the second begins
ENDS_AT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}

#: each alternative runs on to the end of the page where nothing closes it, so no part of a page is read again and again
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:{HIDDEN_XML})\b[^>]*+(?<=/)>|<(?P<hidden>{HIDDEN}|{HIDDEN_XML})\b[^>]*+(?:>.*?(?:</(?P=hidden)\s*>|\Z)|\Z)"
    r"""|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<more>(?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


def blocks_of(page: str) -> list[Block]:
    """The leaf blocks of a page in order."""
    found: list[Block] = []
    path: list[tuple[str, list[str]]] = []
    still_open: Counter[str] = Counter()
    text: list[str] = []
    linked, in_link, at = 0, False, 0

    def end_block() -> None:
        nonlocal linked
        whole = " ".join(html.unescape("".join(text)).split())
        if whole:
            found.append(([part for _, parts in path[-DEEPEST:] for part in parts], whole, linked))
        text.clear()
        linked = 0

    for token in TOKEN.finditer(page):
        piece = page[at : token.start()]
        at = token.end()
        text.append(piece)
        linked += len(piece) * in_link
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            in_link = not token["close"] if tag == "a" else in_link
            if tag in ("br", "mtd"):
                text.append(" ")
            continue
        end_block()
        if tag in EMPTY:
            continue
        if token["close"]:
            while still_open[tag]:
                closed = path.pop()[0]
                still_open[closed] -= 1
                if closed == tag:
                    break
            continue
        if path and (path[-1][0] == "p" or tag in ENDS_AT.get(path[-1][0], ())):
            still_open[path.pop()[0]] -= 1
        names = " ".join("".join(m) for m in NAMES.findall(token["more"])).lower()
        still_open[tag] += 1
        path.append((tag, [tag, *("." + name for name in re.findall(r"[a-z]+", names))]))
    text.append(page[at:])
    end_block()
    return found


def train_labeller(pages: DataFrame) -> BlockLabeller:
    """A model trained on layouts filled with words of a few pages, the same ones on every run."""
    sample = pages.where("html IS NOT NULL").orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_PAGES)
    words = [word for row in sample.select("html").collect() for _, text, _ in blocks_of(row.html) for word in text.split()]
    examples, labels = layouts(words or ["text"])
    model = BlockLabeller()
    model.train([features(blocks) for blocks in examples], labels)
    return model


def extract_main_text(pages: DataFrame, model: BlockLabeller | None = None) -> DataFrame:
    """page_id, url, text and its number of characters for each row of ``pages``."""
    ship_package(pages.sparkSession)
    shared = pages.sparkSession.sparkContext.broadcast(model or train_labeller(pages))

    def texts(batch: list[str]) -> list[str]:
        found = [blocks_of(page) for page in batch]
        result = [""] * len(batch)
        # pages of like length share a step, so little is padded
        order = sorted((i for i, blocks in enumerate(found) if blocks), key=lambda i: len(found[i]))
        for start in range(0, len(order), PAGES_AT_ONCE):
            some = order[start : start + PAGES_AT_ONCE]
            for i, main in zip(some, shared.value.predict([features(found[i]) for i in some]), strict=True):
                result[i] = "\n".join(found[i][k][1] for k in np.flatnonzero(main))
        return result

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.slice(start, 1024)
                text = pa.array(texts(part["html"].to_pylist()), pa.string())
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], text], ["page_id", "url", "text"])

    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    kind = pages.schema["page_id"].dataType.simpleString()
    found = rows.mapInArrow(run, f"page_id {kind}, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
