"""Main text of web pages by a linear-chain conditional random field.

A page is cut into leaf blocks: runs of text that no block-level tag divides. The field labels the
blocks in page order as article or not, from the tags above a block, the words in their class and id
attributes, and the shape of its text. It is trained on labelled pages of ``page_layouts`` and decoded
by Viterbi.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyday.llm.common import run_batches
from keyday.llm.page_layouts import labelled_pages
from keyday.sources.tables import read_table

INLINE = frozenset("a abbr b bdi bdo big br cite code data dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("script style noscript template head title textarea select option iframe object svg".split())
HEAD_PARTS = frozenset("base link meta noscript script style template title".split())
CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())
EPOCHS, RATE, PAGES = 12, 0.2, 400


class Block(NamedTuple):
    text: str
    path: tuple[str, ...]
    linked: int


class BlockParser(HTMLParser):
    """Collects the leaf blocks of a page; character references are decoded."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, str]] = []
        self.hidden = self.links = self.linked = 0
        self.parts: list[str] = []

    def flush(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.blocks.append(Block(text, tuple(entry[1] for entry in self.open if entry[0] not in INLINE), self.linked))
        self.parts, self.linked = [], 0

    def pop(self, at: int) -> None:
        for tag, _ in self.open[at:]:
            self.hidden -= tag in UNSEEN
            self.links -= tag == "a"
        del self.open[at:]

    def leave_head(self) -> None:
        """Closes the head at the first thing that cannot stand in it, since its end tag may be left out."""
        if self.open and self.open[-1][0] == "head":
            self.pop(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_PARTS:
            self.leave_head()
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self.flush()
            if tag in CLOSED_BY_NEXT:
                for at in range(len(self.open) - 1, -1, -1):
                    if self.open[at][0] == tag:
                        self.pop(at)
                        break
                    if self.open[at][0] not in INLINE:
                        break
        if tag in EMPTY:
            return
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")) if attrs else ""
        self.open.append((tag, f"{tag} {names.lower()}".strip()))
        self.hidden += tag in UNSEEN
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.pop(at)
                return

    def handle_data(self, data: str) -> None:
        if self.hidden and not data.isspace():
            self.leave_head()
        if not self.hidden:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def page_blocks(html: str) -> list[Block]:
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser.blocks


@lru_cache(maxsize=1 << 14)
def path_features(path: tuple[str, ...]) -> tuple[str, ...]:
    """Tags above a block, its own tag, and the words of their class and id attributes."""
    found = {f"in {entry.split(' ', 1)[0]}" for entry in path}
    for entry in path:
        found.update(f"named {name}" for name in re.findall(r"[a-z]+", entry.partition(" ")[2]))
    return tuple(sorted(found | {f"tag {path[-1].split(' ', 1)[0]}" if path else "tag none"}))


def text_features(block: Block) -> tuple[str, ...]:
    size = len(block.text)
    return (f"size {min(5, size.bit_length() // 2)}", f"linked {4 * block.linked // max(1, size)}",
            "sentence" if block.text[-1] in ".!?…:;\"'" else "no sentence")


def features(block: Block) -> tuple[str, ...]:
    return path_features(block.path) + text_features(block)


def log_sum(a: float, b: float) -> float:
    high = max(a, b)
    return high + math.log1p(math.exp(min(a, b) - high))


class ChainModel:
    """A field with two labels; the evidence of a block is for label 1 against label 0."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = {}
        self.moves = [[0.0, 0.0], [0.0, 0.0]]

    def evidence(self, found: Iterable[str]) -> float:
        return sum(self.weights.get(name, 0.0) for name in found)

    def learn(self, rows: list[tuple[str, ...]], labels: list[int], rate: float) -> None:
        """One gradient step on the log-likelihood of a page, by the forward-backward algorithm."""
        if not rows:
            return
        scores, moves, n = [self.evidence(row) for row in rows], self.moves, len(rows)
        ahead, behind = [(0.0, scores[0])], [(0.0, 0.0)]
        for score in scores[1:]:
            a, b = ahead[-1]
            ahead.append((log_sum(a + moves[0][0], b + moves[1][0]), score + log_sum(a + moves[0][1], b + moves[1][1])))
        for score in scores[:0:-1]:
            a, b = behind[-1]
            behind.append((log_sum(moves[0][0] + a, moves[0][1] + score + b), log_sum(moves[1][0] + a, moves[1][1] + score + b)))
        behind.reverse()
        total = log_sum(*ahead[-1])
        change = [[0.0, 0.0], [0.0, 0.0]]
        for i in range(1, n):
            change[labels[i - 1]][labels[i]] += rate
            for x in (0, 1):
                for y in (0, 1):
                    change[x][y] -= rate * math.exp(ahead[i - 1][x] + moves[x][y] + y * scores[i] + behind[i][y] - total)
        for row, label, (_, forward), (_, backward) in zip(rows, labels, ahead, behind):
            step = rate * (label - math.exp(forward + backward - total))
            for name in row:
                self.weights[name] = self.weights.get(name, 0.0) + step
        self.moves = [[moves[x][y] + change[x][y] for y in (0, 1)] for x in (0, 1)]

    def decode(self, rows: list[tuple[str, ...]]) -> list[int]:
        """The most likely labels of a page."""
        if not rows:
            return []
        best, back = (0.0, self.evidence(rows[0])), []
        for row in rows[1:]:
            came = [max((0, 1), key=lambda x: best[x] + self.moves[x][y]) for y in (0, 1)]
            score = self.evidence(row)
            best = tuple(best[came[y]] + self.moves[came[y]][y] + y * score for y in (0, 1))
            back.append(came)
        labels = [int(best[1] > best[0])]
        for came in reversed(back):
            labels.append(came[labels[-1]])
        return labels[::-1]


def trained_model(pages: int = PAGES) -> ChainModel:
    """A model trained on labelled pages; the same for the same number of pages."""
    model, data = ChainModel(), []
    for html, main in labelled_pages(pages):
        blocks = page_blocks(html)
        data.append(([features(block) for block in blocks], [int(block.text in main) for block in blocks]))
    for epoch in range(EPOCHS):
        for rows, labels in data:
            model.learn(rows, labels, RATE / (1 + epoch))
    return model


def main_text(html: str, model: ChainModel) -> str:
    """The article's blocks in page order, two line feeds between them."""
    blocks = page_blocks(html)
    labels = model.decode([features(block) for block in blocks])
    return "\n\n".join(block.text for block, label in zip(blocks, labels) if label)


def extract_main_text(pages: DataFrame, model: ChainModel, html_col: str = "html") -> DataFrame:
    """The columns of ``pages`` other than the html, then ``text`` and ``n_chars``.

    Null and empty pages, and pages without an article, have an empty text. Repeated rows repeat.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)
    kept = [name for name in pages.columns if name not in (html_col, "text", "n_chars")]

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html or "", shared.value) for html in batch.column(len(kept)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string()),
                                              pa.array(list(map(len, texts)), pa.int64())], [*kept, "text", "n_chars"])

    picked = pages.select(*kept, html_col)
    schema = picked.drop(html_col).withColumns({"text": F.lit(""), "n_chars": F.lit(0).cast("long")}).schema
    return run_batches(picked, work, schema)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page, without menus, adverts, forms and comments."""
    return extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"), trained_model())
