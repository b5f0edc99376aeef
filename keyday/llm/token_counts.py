"""Word-piece token counts by a linear longest-match automaton.

Greedy word-piece encoding takes the longest known piece at the start of a word, then the longest
continuation piece, and so on. The automaton is a trie of all pieces with failure links. A node's
link leads to where matching goes on when no child fits, and its pop count says how many pieces are
then complete. So one pass over a word's characters gives the number of its pieces, without going
back and without building a piece.

A SentencePiece vocabulary also has a bare word start, after which any continuation piece may follow,
and pieces for single bytes, which spell the characters that no other piece does.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyday.llm.common import run_batches
from keyday.sources.tables import read_table

WORDS_KEPT = 150_000
NOWHERE = -1
START, CONTINUE = 0, 1


def byte_count(char: str) -> int:
    return len(char.encode("utf-8", "surrogatepass"))


class PieceCounter:
    """Counts the pieces of words; a word that the vocabulary cannot spell counts as one unknown token.

    An empty piece in ``first`` is a bare word start. With ``has_bytes``, a character at which no
    continuation piece fits counts as its UTF-8 bytes.
    """

    def __init__(self, first: Iterable[str], continuing: Iterable[str], has_bytes: bool = False) -> None:
        first, self.has_bytes = set(first), has_bytes
        self.children: list[dict[str, int]] = [{}, {}]
        ends = set()
        for root, pieces in ((START, first), (CONTINUE, continuing)):
            for piece in filter(None, pieces):
                node = root
                for char in piece:
                    if char not in self.children[node]:
                        self.children[node][char] = len(self.children)
                        self.children.append({})
                    node = self.children[node][char]
                ends.add(node)
        self.link, self.pops = [NOWHERE] * len(self.children), [0] * len(self.children)
        if "" in first:
            self.link[START], self.pops[START] = CONTINUE, 1
        level = [START, CONTINUE]
        while level:
            for node in level:
                for char, child in self.children[node].items():
                    if child in ends:
                        self.link[child], self.pops[child] = CONTINUE, 1
                        continue
                    if has_bytes and node == CONTINUE:
                        self.link[child], self.pops[child] = CONTINUE, byte_count(char)
                        continue
                    at, popped = self.link[node], self.pops[node]
                    while at != NOWHERE and char not in self.children[at]:
                        if has_bytes and at == CONTINUE:
                            break
                        at, popped = self.link[at], popped + self.pops[at]
                    if at != NOWHERE and char in self.children[at]:
                        self.link[child], self.pops[child] = self.children[at][char], popped
                    elif at != NOWHERE:
                        self.link[child], self.pops[child] = CONTINUE, popped + byte_count(char)
            level = [child for node in level for child in self.children[node].values()]

    def count(self, word: str) -> int:
        node, total = START, 0
        for char in word:
            while char not in self.children[node]:
                if self.has_bytes and node == CONTINUE:
                    total += byte_count(char)
                    break
                total, node = total + self.pops[node], self.link[node]
                if node == NOWHERE:
                    return 1
            else:
                node = self.children[node][char]
        while node not in (START, CONTINUE):
            total, node = total + self.pops[node], self.link[node]
            if node == NOWHERE:
                return 1
        return total


def sentence_pieces(path: str) -> tuple[list[str], list[str], bool]:
    """Pieces that start a word, pieces that continue one, and whether there are byte pieces, from a SentencePiece model file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    pieces = [model.id_to_piece(i) for i in range(size)
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return ([p[1:] for p in pieces if p.startswith("▁")], [p for p in pieces if not p.startswith("▁")],
            any(map(model.is_byte, range(size))))


def count_tokens(docs: DataFrame, counter: PieceCounter, id_col: str = "doc_id") -> DataFrame:
    """Id, ``n_words`` and ``n_tokens`` of every text; words end at white space.

    Null and empty texts have no tokens. Repeated rows repeat.
    """
    shared = docs.sparkSession.sparkContext.broadcast(counter)

    class Counts(dict):
        def __missing__(self, word: str) -> int:
            if len(self) >= WORDS_KEPT:
                self.clear()
            self[word] = n = shared.value.count(word)
            return n

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counts()
        for batch in batches:
            words = [(text or "").split() for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(list(map(len, words)), pa.int64()),
                 pa.array([sum(map(counts.__getitem__, row)) for row in words], pa.int64())], [id_col, "n_words", "n_tokens"])

    return run_batches(docs.select(F.col(id_col).cast("long"), "text"), work, f"{id_col} long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Word-piece tokens of every document, to plan token budgets without tokenising."""
    path = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, data_dir, "documents"), PieceCounter(*sentence_pieces(path)))
