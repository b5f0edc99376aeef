"""Collocations, vector search and importance resampling against brute force. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest

from keyday.llm import collocations, importance, vector_search

CAPITALS = {code: code + 32 for code in range(65, 91)}
DOCS = "doc_id long, text string, lang string, phrase string, rank int, n long, score long, id int"


def sentences(n: int, seed: int) -> str:
    draw = Random(seed)
    common = ["New York City hall", "state of the art", "ÉCOLE de Musique", "a", "of", "the", "the the the"]
    return " ".join(draw.choice(common) + draw.choice(["", "", " ", ".", "!\n", "\t", "\r", " x"]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Repeated rows, null, blank and very long texts, texts without a language or id, clashing columns."""
    texts = [sentences(40, i) for i in range(30)] + ["", None, " \t\n", ". . !", "one", sentences(20_000, 99), "the " * 300]
    rows = [(i, text, ("en", "fr", None)[i % 3], "x", 1, 2, 3, 4) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, *rows[:5], (None, texts[7], "und", None, None, None, None, None)], DOCS)


def plain_collocations(docs, min_count: int, longest: int, cover: int, top: int) -> list[tuple]:
    found, sizes = Counter(), Counter()
    for row in docs.collect():
        lang = row.lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (row.text or "").translate(CAPITALS)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            found.update((lang, tuple(words[i:i + n])) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    frequent = {key: a for key, a in found.items() if a >= min_count and len(key[1]) > 1}
    covered = {(lang, words[i:j]) for (lang, words), longer in frequent.items() for i in range(len(words))
               for j in range(i + 2, len(words) + 1) if j - i < len(words) and 100 * longer >= cover * found[lang, words[i:j]]}
    ranked: dict[str, list] = {}
    for (lang, words), a in frequent.items():
        if (lang, words) not in covered:
            cuts = [(found[lang, words[:k]], found[lang, words[k:]]) for k in range(1, len(words))]
            score, k = min((2_000_000 * a // (left + right), k) for k, (left, right) in enumerate(cuts))
            ranked.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), *cuts[k]))
    return sorted((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score) for lang, rows in ranked.items()
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1))


@pytest.mark.parametrize("shards, longest", [(1, 4), (3, 4), (4, 5)])
def test_collocations_equal_a_full_count(docs, shards, longest):
    found = collocations.collocations(docs.repartition(7), min_count=12, longest=longest, top=40, shards=shards)
    assert sorted(map(tuple, found.collect())) == plain_collocations(docs, 12, longest, 80, 40)


def test_a_full_bitmap_changes_no_count(docs, monkeypatch):
    monkeypatch.setattr(collocations, "bitmap", lambda _: np.full(collocations.FILTER_BITS // 8, 255, np.uint8))
    found = collocations.collocations(docs, min_count=12, top=40)
    assert sorted(map(tuple, found.collect())) == plain_collocations(docs, 12, 4, 80, 40)


def test_a_corpus_without_documents_has_no_collocations(docs):
    assert collocations.collocations(docs.limit(0)).count() == 0


def plain_nearest(rows: list[tuple], asked: dict[int, list], k: int) -> list[tuple]:
    whole = lambda vector: [math.floor(256 * x) for x in vector]
    fine = [(i, whole(v)) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for query, vector in asked.items():
        scores = sorted((-max(-2**63, min(2**63 - 1, sum(a * b for a, b in zip(whole(vector), other)))), i)
                        for i, other in fine if i != query)
        out += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("size", [1.0, 1e9])
def test_nearest_vectors_equal_all_products(spark, size):
    draw = np.random.default_rng(5)
    rows = [(i, (size * draw.normal(size=7)).tolist()) for i in range(200)]
    rows += [(1000 + i, rows[3][1]) for i in range(40)]  # copies tie
    rows += [(2000, None), (2010, [1.0, None]), (2020, [math.nan] * 7), (2030, [math.inf] * 7), (None, rows[0][1]), (2040, []),
             (2050, [size, -size]), rows[20]]
    vectors = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], "vec_id long, embedding array<double>, id int, score int")
    found = vector_search.nearest(vectors.repartition(5), vectors.where("vec_id % 10 = 0"), k=5)
    fine = {i: v for i, v in rows if i is not None and i % 10 == 0 and i not in (2000, 2010, 2020, 2030)}
    assert sorted(map(tuple, found.collect())) == plain_nearest(rows, fine, 5)


def test_nearest_vectors_in_several_blocks_and_small_tables(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERIES_AT_ONCE", 3)
    rows = [(i, [float(i % 4), 1.0, -0.5]) for i in range(12)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert sorted(map(tuple, vector_search.nearest(vectors, vectors, k=20).collect())) == plain_nearest(rows, dict(rows), 20)
    assert vector_search.nearest(vectors, vectors.limit(0)).count() == 0
    assert vector_search.nearest(vectors.limit(0), vectors).count() == 0


def plain_draw(docs: list, target: list) -> list[tuple]:
    def runs(text: str | None) -> tuple[int, list[int]]:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(CAPITALS))
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3)
                            for i in range(len(words) - n + 1)]

    corpus, wanted = [runs(row.text) for row in docs], Counter(b for row in target for b in runs(row.text)[1])
    held = Counter(bucket for _, found in corpus for bucket in found)
    ratio = (held.total() + 10_000) / (wanted.total() + 10_000)
    rows = []
    for row, (n_words, found) in zip(docs, corpus):
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) / (held[b] + 1) * ratio)) for b in found)
        drawn = int(hashlib.sha256(f"42:{'' if row.doc_id is None else row.doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((row.doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32))), n_words))
    able = sorted((row for row in rows if row[4] >= 20), key=lambda row: (-row[3], row[0] is not None, row[0]))
    ranks = [(*row[:4], i + 1 if i < 30 * len(able) // 100 else None) for i, row in enumerate(able)]
    return sorted(ranks + [(*row[:4], None) for row in rows if row[4] < 20], key=repr)


def test_draw_equals_a_plain_sum_of_gains(spark, docs):
    target = spark.createDataFrame([("State of the art",), (None,), ("École de musique, the end",)], "text string")
    found = importance.resampled(docs.repartition(6), target, percent=30)
    assert sorted(map(tuple, found.collect()), key=repr) == plain_draw(docs.collect(), target.collect())


def test_draw_from_or_towards_nothing(docs):
    assert importance.resampled(docs.limit(0), docs).count() == 0
    assert importance.resampled(docs, docs.limit(0)).count() == docs.count()


def test_planes_give_back_counts_and_exact_weights():
    draw = np.random.default_rng(3)
    counts = draw.integers(0, 300, (5, importance.BUCKETS)) * (draw.random((5, importance.BUCKETS)) < 0.1)
    planes = [importance.count_planes(np.repeat(np.arange(importance.BUCKETS), row)) for row in counts] + [b""]
    assert all((importance.plane_counts(np.frombuffer(p, np.uint8)) == row).all() for p, row in zip(planes, counts))
    gains = draw.integers(-9000, 9000, importance.BUCKETS)
    assert importance.weights(planes, gains).tolist() == [*(counts @ gains).tolist(), 0]
