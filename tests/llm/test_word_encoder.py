"""Ids of the word encoder against the tokenizer library on random text made up for the test."""

from __future__ import annotations

import os
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from keyday.llm.token_files import WordEncoder


def test_ids_equal_the_library_for_any_characters():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    draw = Random(8)
    letters = "abcXYZ éßŁ.,!?'12 \t\n\x1c\x1d\x1e\x1f\x85\xa0 \u200b中か🙂"
    for _ in range(3000):
        text = "".join(draw.choices(letters, k=draw.randint(0, 30)))
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids, repr(text)


def test_a_batch_of_texts_looks_each_word_up_once():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    texts = ["rain and wind$$$", None, "", " wind, rain\x1cand 7 ", "rain 7 rain"] * 50
    expected = [encoder._whole(text or "") for text in texts]
    asked = []
    encoder.pieces.clear()
    encoder.pieces.find = lambda letters, find=encoder.pieces.find: asked.append(letters) or find(letters)
    assert encoder.encode_all(pa.array(texts)).to_pylist() == expected
    assert sorted(asked) == ["and", "rain", "wind"]
