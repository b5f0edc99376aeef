"""Corpus texts as token ids in compressed binary files.

A token file is a Parquet folder with one row per block. A row names its documents, says where in
the corpus the block starts, and holds the ids encoded by ``range_coding``. Blocks decode
independently of each other. The frequency table they share lies beside them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterable, Iterator
from string import punctuation
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyday.llm.common import batches_of, run_batches
from keyday.llm.range_coding import Block, FrequencyTable, decode, encode
from keyday.sources.tables import job_folder, read_table

BLOCK_IDS = 1 << 20
WORDS_KEPT = 250_000
BYTES_AT_ONCE = 4 << 20  # of texts whose words are looked up together
MARKS = r"""!"#$%&()*+,\-./:;<=>?@[\\\]^_`{|}~"""  # ASCII punctuation but the apostrophe, which joins letters, for a pattern
SEPARATORS = "\x1c\x1d\x1e\x1f"  # white space to str.split, but not to tokenizers
END_ID = 1
BLOCK_COLUMNS = ("part int, block int, part_start long, doc_ids array<long>, lengths array<long>, n_ids long, "
                 "lanes int, stream binary, states binary, offsets array<long>, checksum long")

_encoders: dict[int, "WordEncoder"] = {}


class Remembered(dict):
    """Results of a function for arguments seen before.

    When it has grown too large, what it holds becomes the older half, from which arguments that come
    again are taken back; the half before that is forgotten. So frequent words stay.
    """

    def __init__(self, find: Callable[[str], bytes]) -> None:
        super().__init__()
        self.find, self.older = find, {}

    def __missing__(self, key: str) -> bytes:
        found = self.older.get(key)
        if found is None:
            found = self.find(key)
        if len(self) >= WORDS_KEPT:
            self.older = dict(self)
            self.clear()
        self[key] = found
        return found


def values(column: pa.Array) -> list:
    """The same as ``to_pylist`` for texts and bytes, many times faster."""
    return column.to_numpy(zero_copy_only=False).tolist()


class WordEncoder:
    """Ids of texts under a tokenizer that drops white space, remembering words it has seen.

    Such a tokenizer encodes each word by itself. Splitting a word into pieces costs more than
    encoding them, so plain words (Latin letters, then perhaps punctuation) skip the splitting: the
    letters are one piece. Both properties are tried on sample words; a tokenizer without them
    encodes whole texts.

    Texts are taken many at a time: Arrow finds their different words, each is looked up once, and
    Arrow copies its ids to all its places.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.words, self.pieces = Remembered(self._whole), Remembered(self._piece)
        self.letters = self._letters()
        self.plain = f"^(?P<letters>[{''.join(map(chr, self.letters))}]+)(?P<marks>[{MARKS}]*)$" if self.letters else None
        samples = ["Word", "word.", "Été,", "naïveté", "don't", "a1b", "ßtraße?!", "x", *(f"a{mark}{mark}" for mark in punctuation)]
        joined = " ".join(samples) + "\n\t" + " ".join(samples)
        self.by_word = self._joined(samples) * 2 == self._whole(joined)
        if not self.by_word:
            self.plain = None
            self.words.clear()
            self.by_word = self._joined(samples) * 2 == self._whole(joined)

    def _joined(self, words: list[str]) -> bytes:
        return b"".join(self._ids_of_words(pa.array(words, pa.large_string())).to_pylist())

    def _letters(self) -> dict[int, str]:
        """What the tokenizer makes of each Latin letter before encoding, if that is one piece."""
        norm, pre = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if norm is None or pre is None:
            return {}
        found = {}
        for code in range(0x41, 0x250):
            if chr(code).isalpha() and len(pieces := pre.pre_tokenize_str(norm.normalize_str(chr(code)))) == 1:
                found[code] = pieces[0][0]
        return found

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _piece(self, letters: str) -> bytes:
        tokens = self.tokenizer.model.tokenize(letters.translate(self.letters))
        return pack(f"<{len(tokens)}I", *[token.id for token in tokens])

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        """The ids of each word, as bytes."""
        if self.plain is None:
            return pa.array([self.words[word] for word in values(words)], pa.large_binary())
        letters, marks = map(values, pc.extract_regex(words, self.plain).flatten())
        heads = [self.pieces[plain] if plain else self.words[word] for plain, word in zip(letters, values(words))]
        tails = [self.words[mark] if mark else b"" for mark in marks]
        return pc.binary_join_element_wise(pa.array(heads, pa.large_binary()), pa.array(tails, pa.large_binary()),
                                           pa.scalar(b"", pa.large_binary()))

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """The ids of every text as little-endian unsigned 32-bit integers; a null is an empty text."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        alone = pa.array([not self.by_word] * len(texts), pa.bool_())
        for mark in (*self.added, *SEPARATORS):
            alone = pc.or_(alone, pc.match_substring(texts, mark))
        split = pc.utf8_split_whitespace(pc.if_else(alone, "", texts))
        words = split.flatten().dictionary_encode()
        # White space at either end of a text leaves an empty word there, which has no ids.
        ids = self._ids_of_words(words.dictionary).take(words.indices)
        _, starts, data = ids.buffers()
        bounds = np.frombuffer(starts, np.int64)[split.offsets.to_numpy()] if len(ids) else np.zeros(len(texts) + 1, np.int64)
        found = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(bounds), data])
        if not pc.any(alone).as_py():
            return found
        return pa.array([self._whole(text) if whole else ids for text, whole, ids
                         in zip(values(texts), values(alone), values(found))], pa.large_binary())

    def encode(self, text: str) -> bytes:
        """The ids of one text."""
        return self.encode_all(pa.array([text]))[0].as_py()


def encoder(definition: str) -> WordEncoder:
    """The encoder of a tokenizer's JSON text, kept in this process from task to task."""
    key = zlib.crc32(definition.encode())
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def encoded_documents(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id") -> DataFrame:
    """``id`` and ``ids`` of every document: 16-bit integers if the vocabulary allows, else 32-bit."""
    from tokenizers import Tokenizer

    width = id_type(Tokenizer.from_str(tokenizer_json).get_vocab_size())
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all, end = encoder(shared.value).encode_all, np.array([END_ID], width).tobytes()
        for batch in batches:
            step = max(1, batch.num_rows * BYTES_AT_ONCE // max(1, batch.nbytes))
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                found = [np.frombuffer(ids, "<u4").astype(width).tobytes() + end for ids in values(encode_all(part.column(1)))]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.binary())], ["id", "ids"])

    return run_batches(docs.select(F.col(id_col).cast("long").alias("id"), "text"), work, "id long, ids binary")


def id_type(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def id_counts(encoded: DataFrame, vocabulary: int) -> np.ndarray:
    """How often each id occurs; tasks count their share, and at most one row per id reaches the driver."""
    width = id_type(vocabulary)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary, np.int64)
        for batch in batches:
            counts += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), width), minlength=vocabulary)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["token", "n"])

    counts = np.zeros(vocabulary, np.int64)
    for row in run_batches(encoded.select("ids"), work, "token long, n long").groupBy("token").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, id_col: str = "doc_id") -> None:
    """Encodes every document, with end id 1 after it, in ascending id order into ``path``.

    ``path/encoded`` keeps the plain ids, so that a text is encoded once; ``path/blocks`` and
    ``path/frequencies`` are the token file. Null and empty texts give the end id alone. Rows without
    an id come first; rows with equal ids stand side by side.
    """
    from tokenizers import Tokenizer

    spark, vocabulary = docs.sparkSession, Tokenizer.from_str(tokenizer_json).get_vocab_size()
    vocabulary, width = max(vocabulary, END_ID + 1), id_type(vocabulary)
    with batches_of(spark, BYTES_AT_ONCE):
        encoded_documents(docs, tokenizer_json, id_col).write.parquet(f"{path}/encoded")
    encoded = spark.read.parquet(f"{path}/encoded")
    counts = id_counts(encoded, vocabulary)
    spark.createDataFrame([(counts.tolist(),)], "counts array<long>").write.parquet(f"{path}/frequencies")
    shared = spark.sparkContext.broadcast(counts)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part, number, begun = FrequencyTable(shared.value), TaskContext.get().partitionId(), 0, 0
        schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("part_start", pa.int64()),
                            ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("n_ids", pa.int64()),
                            ("lanes", pa.int32()), ("stream", pa.binary()), ("states", pa.binary()),
                            ("offsets", pa.list_(pa.int64())), ("checksum", pa.int64())])
        held: list[tuple[int | None, np.ndarray]] = []

        def closed() -> pa.RecordBatch:
            nonlocal number, begun, held
            lengths = [len(ids) for _, ids in held]
            block = encode(np.concatenate([ids for _, ids in held]), table)
            row = (part, number, begun, [doc for doc, _ in held], lengths, *block)
            number, begun, held = number + 1, begun + sum(lengths), []
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)

        waiting = 0
        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held.append((doc, np.frombuffer(ids, width)))
                waiting += len(held[-1][1])
                if waiting >= BLOCK_IDS:
                    yield closed()
                    waiting = 0
        if held:
            yield closed()

    ordered = encoded.repartitionByRange("id").sortWithinPartitions("id", "ids")
    run_batches(ordered, work, BLOCK_COLUMNS).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row per document of a token file: its id, ``start`` in the corpus, and ``ids`` as 32-bit integers."""
    counts = np.array(spark.read.parquet(f"{path}/frequencies").first()[0], np.int64)
    blocks = spark.read.parquet(f"{path}/blocks")
    before, offsets = 0, {}
    for part, n in sorted(tuple(row) for row in blocks.groupBy("part").agg(F.sum("n_ids")).collect()):
        offsets[part], before = before, before + n
    shared = spark.sparkContext.broadcast((counts, offsets))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, offsets = shared.value
        table = FrequencyTable(counts)
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode(Block(*[row[name] for name in Block._fields]), table).astype("<u4")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + offsets[row["part"]] + row["part_start"]),
                     pa.array([ids[i:j].tobytes() for i, j in zip(starts, ends)], pa.binary())], [id_col, "start", "ids"])

    return run_batches(blocks, work, f"{id_col} long, start long, ids binary")


def tokenizer_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer's JSON text, from ``folder`` or else the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def tokenized_corpus(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Writes the documents to token files and describes each document as the files return it.

    ``start`` counts the ids of all documents before it, ``n_tokens`` includes the end id, and
    ``ids_crc32`` is the checksum of its ids as little-endian unsigned 32-bit integers.
    """
    path = job_folder(docs.sparkSession, "token_files")
    write_token_files(docs, path, tokenizer_definition(tokenizer_folder))
    return read_token_files(docs.sparkSession, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of the whole corpus in binary files, with the place and checksum of each document."""
    return tokenized_corpus(read_table(spark, data_dir, "documents"))
