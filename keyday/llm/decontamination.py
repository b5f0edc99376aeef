"""Benchmark items inside corpus documents, by size-partitioned MinHash containment search.

A long document holds a short test item if most of the item's word shingles occur in it. Comparing
sketches of both sides would miss this, since the item is a tiny part of the document. So only the
items are sketched. Items are partitioned by their number of shingles, and each partition keeps as
many of the smallest shingle hashes (a bottom-k MinHash) as its largest item may miss, plus one. An
item over the threshold then always has a sketch value among the document's shingles. Every such
candidate is verified by exact shingle containment.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyday.llm.common import run_batches, texts_of
from keyday.sources.tables import read_table

ITEMS_AT_ONCE = 50_000
WORDS_KEPT = 150_000
FILTER_BITS = 22
FOUND = "{id} long, item_id long, item_shingles int, shared_shingles int, containment double"

words_of = re.compile(r"\w+").findall


class WordHashes(dict):
    """Hash of each word, kept for words seen before; forgets all when it has grown too large."""

    def __missing__(self, word: str) -> int:
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def shingle_hashes(words: list[str], size: int, hashes: WordHashes) -> np.ndarray:
    """Hash of every run of ``size`` words."""
    ids = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    mixed = np.zeros(max(0, len(ids) - size + 1), np.uint64)
    for i in range(size):
        mixed = (mixed ^ ids[i:i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


class ItemIndex:
    """Sketches of a block of test items, looked up with the shingles of whole documents."""

    def __init__(self, items: list[tuple[int, str]], size: int, threshold: float) -> None:
        self.size, self.threshold, hashes = size, threshold, WordHashes()
        self.items, values, owners = [], [], []
        self.short: dict[int, dict[tuple[str, ...], list[int]]] = {}
        for item_id, text in items:
            words = words_of((text or "").lower())
            if len(words) < size:
                if words:
                    self.short.setdefault(len(words), {}).setdefault(tuple(words), []).append(item_id)
                continue
            shingles = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}
            largest = 1 << (len(shingles) - 1).bit_length()
            may_miss = math.floor((1 - threshold) * largest + 1e-9)
            sketch = np.unique(shingle_hashes(words, size, hashes))[:may_miss + 1]
            values.append(sketch)
            owners.append(np.full(len(sketch), len(self.items)))
            self.items.append((item_id, shingles))
        values = np.concatenate(values) if values else np.empty(0, np.uint64)
        order = np.argsort(values, kind="stable")
        self.values = values[order]
        self.owners = np.concatenate(owners)[order] if owners else np.empty(0, np.int64)
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[self._slot(self.values)] = True

    @staticmethod
    def _slot(values: np.ndarray) -> np.ndarray:
        return (values >> np.uint64(64 - FILTER_BITS)).astype(np.int64)

    def search(self, text: str, hashes: WordHashes) -> list[tuple[int, int, int]]:
        """Item id, its shingles, and how many of them the text holds, for each item found."""
        words = words_of(text.lower())
        found = []
        for size, items in self.short.items():
            runs = set(zip(*[islice(words, i, None) for i in range(size)]))
            found += [(item_id, 1, 1) for run in items.keys() & runs for item_id in items[run]]
        if len(words) < self.size or not len(self.values):
            return found
        shingles = shingle_hashes(words, self.size, hashes)
        likely = np.unique(shingles[self.maybe[self._slot(shingles)]])
        low, high = np.searchsorted(self.values, likely, "left"), np.searchsorted(self.values, likely, "right")
        candidates = {int(owner) for i, j in zip(low, high) for owner in self.owners[i:j]}
        if not candidates:
            return found
        held = set(zip(*[islice(words, i, None) for i in range(self.size)]))
        for owner in sorted(candidates):
            item_id, wanted = self.items[owner]
            shared = len(wanted & held)
            if shared >= self.threshold * len(wanted) - 1e-9:
                found.append((item_id, len(wanted), shared))
        return found


def item_blocks(items: DataFrame, size: int, threshold: float, item_col: str) -> Iterator:
    """The items as broadcast indexes of at most ``ITEMS_AT_ONCE`` items each."""
    rows = items.select(F.col(item_col).cast("long"), "text").toLocalIterator()
    while block := [tuple(row) for row in islice(rows, ITEMS_AT_ONCE)]:
        yield items.sparkSession.sparkContext.broadcast((block, size, threshold))


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", item_col: str = "item_id",
               shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Pairs of a document and a test item of which it holds at least ``threshold`` of the shingles.

    Words are runs of letters, digits and underscores in lower case, so case and punctuation do not
    matter. The items are searched in blocks of a fixed size against all documents; what is sent to
    the tasks stays bounded for any number of items. An item with fewer words than a shingle is one
    shingle as a whole. Null and empty texts match nothing. Repeated documents and repeated items give repeated pairs.
    """
    schema = T._parse_datatype_string(FOUND.format(id=id_col))

    def pairs(block) -> DataFrame:
        def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index, hashes = ItemIndex(*block.value), WordHashes()
            for batch in batches:
                rows = [(doc, item, wanted, shared, shared / wanted)
                        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                        for item, wanted, shared in index.search(text or "", hashes)]
                columns = list(zip(*rows)) or [()] * 5
                types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], schema.names)

        return run_batches(docs.select(F.col(id_col).cast("long"), "text"), work, schema)

    found = docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(items, shingle_words, threshold, item_col):
        found = found.unionByName(pairs(block))
    return found


def drop_documents_with_items(docs: DataFrame, items: DataFrame, item_col: str = "item_id", shingle_words: int = 5,
                              threshold: float = 0.8) -> DataFrame:
    """The documents that hold no test item, in the sense of ``find_items``; columns unchanged.

    Each task passes its clean rows on, so the texts are not shuffled.
    """
    column = docs.columns.index("text")

    def without(docs: DataFrame, block) -> DataFrame:
        def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index, hashes = ItemIndex(*block.value), WordHashes()
            for batch in batches:
                clean = [not index.search(text, hashes) for text in texts_of(batch.column(column))]
                yield batch.filter(pa.array(clean, pa.bool_()))

        return run_batches(docs, work, docs.schema)

    for block in item_blocks(items, shingle_words, threshold, item_col):
        docs = without(docs, block)
    return docs


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found inside a document, so that scores on the benchmark stay honest."""
    return find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
