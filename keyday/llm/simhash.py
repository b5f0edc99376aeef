"""Near-duplicate documents by SimHash fingerprints.

Two documents are linked when their 64-bit fingerprints differ in at most ``max_bits`` bits. By the
pigeonhole principle, if the fingerprint is cut into ``n_blocks`` blocks, such a pair agrees in at
least ``n_blocks - max_bits`` of them. So every choice of that many blocks gives one join key, and
each linked pair meets under at least one key. Candidates are then verified by Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyday.llm.common import checkpointed, connected_components, run_batches, text_bytes, with_text_bytes
from keyday.sources.tables import read_table

HASH_SEED = 42
SMALL_RUN = 16
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """Unsigned SimHash of a text: each bit is the majority of that bit over its shingle hashes.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer words than a shingle
    is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    last = np.minimum(np.arange(max(1, len(words) - shingle_words + 1)) + shingle_words, len(words)) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(last)].tolist()
    stops = ends[last].tolist()
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(last), SHINGLES_AT_ONCE):
        hashes = np.array([digest(joined[i:j], HASH_SEED) for i, j in
                           zip(starts[at:at + SHINGLES_AT_ONCE], stops[at:at + SHINGLES_AT_ONCE])], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * votes > len(last), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", shingle_words: int = 4) -> DataFrame:
    """One row per document: ``id`` and ``fp``, the fingerprint's bits as a signed long."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text, shingle_words) for text in text_bytes(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fp"])

    return run_batches(with_text_bytes(docs, F.col(id_col).cast("long").alias("id")), work, "id long, fp long")


def block_masks(max_bits: int, n_blocks: int) -> list[int]:
    """Signed 64-bit masks, one for each choice of blocks that a linked pair may agree in."""
    edges = [round(64 * i / n_blocks) for i in range(n_blocks + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, n_blocks - max_bits)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def spanning_links(fps: np.ndarray, nodes: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect the same fingerprints as all pairs within ``max_bits`` would.

    Walks outwards from one fingerprint at a time and takes what it reaches off the list, so a
    dense group of near copies costs a few passes over the group instead of all its pairs.
    """
    left, links = np.arange(len(fps)), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(fps[left] ^ fps[at]) <= max_bits
            hit = left[near]
            if len(hit):
                links.append((np.full(len(hit), nodes[at]), nodes[hit]))
                queue.extend(hit)
                left = left[~near]
    return links


def links_in_runs(mask: np.ndarray, key: np.ndarray, fps: np.ndarray, nodes: np.ndarray, max_bits: int) -> tuple:
    """Links among rows that share mask and key; the rows come sorted by both."""
    run = np.concatenate(([0], np.cumsum((mask[1:] != mask[:-1]) | (key[1:] != key[:-1]))))
    size = np.bincount(run)
    links = []
    small = np.flatnonzero((size[run] > 1) & (size[run] <= SMALL_RUN))
    for step in range(1, SMALL_RUN):
        a, b = small[:-step], small[step:]
        same = run[a] == run[b]
        if not same.any():
            break
        a, b = a[same], b[same]
        near = np.bitwise_count(fps[a] ^ fps[b]) <= max_bits
        links.append((nodes[a[near]], nodes[b[near]]))
    starts = np.cumsum(size) - size
    for i in np.flatnonzero(size > SMALL_RUN):
        part = slice(starts[i], starts[i] + size[i])
        links += spanning_links(fps[part], nodes[part], max_bits)
    if not links:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate([a for a, _ in links]), np.concatenate([b for _, b in links])


def fingerprint_links(nodes: DataFrame, max_bits: int, n_blocks: int) -> DataFrame:
    """Links ``a``, ``b`` between rows (``fp``, ``node``) with close fingerprints, each fingerprint once."""
    if not max_bits < n_blocks <= 64:
        raise ValueError("n_blocks must exceed max_bits and be 64 at most")
    masks = F.array(*[F.lit(mask) for mask in block_masks(max_bits, n_blocks)])
    keyed = (nodes.select("fp", "node", F.posexplode(masks).alias("mask", "bits"))
             .select(F.col("mask").cast("short").alias("mask"), F.col("fp").bitwiseAND(F.col("bits")).alias("key"),
                     "fp", "node"))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(parts: list[list[np.ndarray]]) -> pa.RecordBatch:
            columns = [np.concatenate(column) for column in zip(*parts)]
            a, b = links_in_runs(columns[0], columns[1], columns[2].view(np.uint64), columns[3], max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        held: list[list[np.ndarray]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            cut = int(np.argmax((rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1])))
            first_ends = cut > 0 or (held and (held[0][0][-1], held[0][1][-1]) != (rows[0][0], rows[1][0]))
            if first_ends:
                yield found([*held, [column[:cut] for column in rows]])
                held = []
            held.append([column[cut:] for column in rows])
        if held:
            yield found(held)

    return run_batches(keyed.repartition("mask", "key").sortWithinPartitions("mask", "key"), work, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", shingle_words: int = 4, max_bits: int = 4,
                    n_blocks: int = 7) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id that links of at most ``max_bits`` bits lead to, the document
    itself included. Equal fingerprints count once in the search, so thousands of exact copies cost
    no more than one. More blocks give longer join keys: fewer candidates, but more keys a document.

    Null and empty texts have fingerprint 0 and are linked like any other. A row without an id gets
    the component of its fingerprint, or null if only such rows have it. Repeated rows repeat.
    """
    prints = checkpointed(fingerprints(docs, id_col, shingle_words))
    nodes = checkpointed(prints.groupBy("fp").agg(F.min("id").alias("node")))
    joined = connected_components(fingerprint_links(nodes.where("node is not null"), max_bits, n_blocks))
    classes = nodes.join(joined, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return (prints.join(classes, "fp")
            .select(F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                    "component_id"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents without those that have a near duplicate with a smaller id; columns unchanged.

    Rows that repeat both id and text are one document. Rows without an id stay.
    """
    classes = near_duplicates(docs, id_col, shingle_words, max_bits)
    gone = classes.where(f"{id_col} <> component_id").select(id_col).distinct()
    return docs.join(gone, id_col, "left_anti").dropDuplicates([id_col, "text"]).select(*docs.columns)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document, to keep one text of each group."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
