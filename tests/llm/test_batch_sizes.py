"""Texts reach Python in small batches, so that a task's memory does not follow the length of the texts."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from keyday.llm import common, token_files

DEFINITION = """{"version": "1.0", "truncation": null, "padding": null, "added_tokens": [], "normalizer": null,
 "pre_tokenizer": {"type": "Whitespace"}, "post_processor": null, "decoder": null,
 "model": {"type": "WordLevel", "vocab": {"[UNK]": 0, "end": 1, "word": 2}, "unk_token": "[UNK]"}}"""


def sizes(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["bytes"])


def test_token_files_encode_long_texts_in_small_batches(spark, tmp_path, monkeypatch):
    docs = spark.range(0, 3000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 1000).alias("text"))
    encode, seen = token_files.encoded_documents, []

    def measured(frame, *others):
        seen.extend(row[0] for row in common.run_batches(frame.select("text"), sizes, "bytes long").collect())
        return encode(frame, *others)

    monkeypatch.setattr(token_files, "encoded_documents", measured)
    before = spark.conf.get(common.BATCH_BYTES)
    token_files.write_token_files(docs, str(tmp_path / "tokens"), DEFINITION)
    assert max(seen) < 5 << 20 and sum(seen) >= 3000 * 5000
    assert spark.conf.get(common.BATCH_BYTES) == before
    read = token_files.read_token_files(spark, str(tmp_path / "tokens"))
    assert read.agg(F.sum(F.octet_length("ids") / 4)).first()[0] == 3000 * 1001


def test_texts_of_a_column_keep_their_order():
    assert list(common.texts_of(pa.array(["a", None, "b", "c"]), at_once=3)) == ["a", "", "b", "c"]
