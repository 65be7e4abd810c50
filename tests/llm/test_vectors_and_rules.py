"""Whitening, vector codes and quality rules against brute-force versions on built rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import zstandard

from tidemark.llm import quality_rules, queries, vector_codes, whitening

SCHEMA = "vec_id long, embedding array<double>, label int, row string"
ODD = [(900, None, 1, "x"), (901, [math.nan] * 8, 1, "x"), (902, [1.0, None] * 4, 1, "x"), (903, [math.inf] * 8, 1, "x"), (904, [], 1, "x"),
       (905, [0.5] * 4, 2, "x")]


def _vectors(count=700):
    rng = np.random.default_rng(2)
    return rng.standard_normal((count, 8)) * np.linspace(0.1, 1, 8)


def _table(spark, vectors, odd=ODD):
    rows = [(i, v.tolist(), None if i % 5 == 0 else i % 3, "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame([*rows, rows[0], (None, *rows[1][1:]), *odd], SCHEMA).repartition(5)


def test_whitened_rows_equal_a_dense_computation(spark):
    vectors = _vectors()
    x = np.floor(64 * np.vstack([vectors, vectors[:2]])).astype(int) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    got = whitening.whiten(_table(spark, vectors), components=5).collect()
    assert len(got) == 5 * n and {r.n for r in got} == {n}
    assert all(r.identity_error < 1e-9 for r in got)
    for r in got:
        if r.vec_id is not None:
            own = x[r.vec_id]
            assert int(r.deviation) == sum((n * int(c) - int(s)) ** 2 for c, s in zip(own, total))
            expected = (own - total / n) @ axes[:, -r.component] / np.sqrt(values[-r.component])
            assert abs(abs(r.whitened) - abs(expected)) < 1e-6
            assert abs(r.explained - values[-r.component] / values.sum()) < 1e-9


def test_components_without_variance_are_null(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0 + i, 3.0], 0, "x") for i in range(4)], SCHEMA)
    got = whitening.whiten(same).orderBy("vec_id", "component").collect()
    assert len(got) == 12 and all((r.whitened is None) == (r.component > 1) for r in got)
    one = whitening.whiten(same.where("vec_id = 0")).collect()
    assert [(r.whitened, r.explained, r.identity_error) for r in one] == [(None, None, None)] * 3
    assert whitening.whiten(same.where("vec_id < 0")).count() == 0


def test_deviation_stays_exact_beyond_64_bits():
    x = np.array([[0, 10 ** 9], [10 ** 9, 0]])
    model = whitening.Whitener(10 ** 9, 10 ** 9 * np.array([5, 7]), np.zeros((0, 2)), np.zeros(0))
    want = [sum((10 ** 9 * int(c) - s) ** 2 for c, s in zip(row, (5 * 10 ** 9, 7 * 10 ** 9))) for row in x]
    assert [int(v) for v in model.deviations(x).to_pylist()] == want


@pytest.mark.parametrize("width,size", [(1, 300), (2, 60), (16, 256), (3, 1)])
def test_split_tree_finds_the_nearest_with_ties(width, size):
    rng = np.random.default_rng(width)
    entries, queries_ = rng.integers(-9, 9, (size, width)), rng.integers(-12, 12, (2000, width))
    squares = np.square(queries_[:, None] - entries).sum(axis=2)
    number, best = vector_codes.SplitTree(entries).nearest(queries_)
    assert (number == squares.argmin(axis=1)).all() and (best == squares.min(axis=1)).all()


def test_codes_equal_plain_clustering(spark):
    vectors = _vectors()
    x = np.floor(1024 * np.vstack([vectors, vectors[:2]])).astype(int)
    order = [0, len(vectors), *range(1, len(vectors)), len(vectors) + 1]  # the repeated first row, and the null id last
    x = x[order].reshape(-1, 4, 2)
    books = x[:256].copy().transpose(1, 0, 2)

    def nearest():
        squares = [np.square(x[:, p, None] - books[p]).sum(axis=2) for p in range(4)]
        return np.array([s.argmin(axis=1) for s in squares]).T, sum(s.min(axis=1) for s in squares)

    for _ in range(4):
        codes, _ = nearest()
        for p in range(4):
            for e in set(codes[:, p]):
                mine = x[codes[:, p] == e, p]
                books[p, e] = mine.sum(axis=0) // len(mine)
    codes, error = nearest()
    coded, found = vector_codes.compress_vectors(_table(spark, vectors), keep=("label", "row"))
    assert (found.entries == books).all()
    assert sorted((-1 if r.vec_id is None else r.vec_id, bytes(r.codes), r.error) for r in coded.collect()) == sorted(
        (-1 if i == len(x) - 1 else max(0, i - 1), bytes(c.tolist()), e) for i, (c, e) in enumerate(zip(codes, error)))


def test_codes_of_few_and_no_vectors(spark, tmp_path):
    table = _table(spark, _vectors(3))
    table.write.parquet(f"{tmp_path}/some/embeddings.parquet")
    got = queries.embedding_codes(spark, f"{tmp_path}/some").collect()
    assert len(got) == 5 and {r.error for r in got} == {r.label_error for r in got} == {0}
    table.where("vec_id < 0").write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert queries.embedding_codes(spark, f"{tmp_path}/none").count() == 0


def _plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(runs)
    covered = {j for i, run in enumerate(runs) if often[run] > 1 for j in range(i, i + 8)}
    seen, lines = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            lines += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(covered)


def test_quality_counts_equal_a_plain_version(spark):
    rnd = random.Random(6)
    texts = [None, "", " \n\n ", "#", "a b c d e f g h " * 3, "é ü\r\né ü\r\n\x0b\né ü", "x" * 300_000]
    for _ in range(60):
        lines = [" ".join(rnd.choice(("on", "the", "ß%", "漢字", "*")) for _ in range(rnd.randint(0, 12))) for _ in range(12)]
        texts.append("\n".join(rnd.choice(lines) for _ in range(rnd.randint(1, 20))))
    rows = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id long, text string, kept boolean")
    for r in quality_rules.check_quality(rows).collect():
        want = _plain_counts(texts[r.doc_id] or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r.base_failed and r.kept)


def test_bands_part_prose_from_repeats_and_noise():
    rnd, packer = random.Random(8), zstandard.ZstdCompressor()
    syllables = [a + b for a in "bdfgklmnprstvw" for b in ("a", "e", "i", "o", "u", "an", "er", "is")]
    vocabulary = ["".join(rnd.choice(syllables) for _ in range(rnd.randint(1, 4))) for _ in range(4000)]
    for size in (40, 300, 3000, 20000):
        prose = " ".join(vocabulary[int(4000 * rnd.random() ** 3)] for _ in range(size)).encode()
        assert quality_rules.compresses_like_prose(prose, packer), size
        assert not quality_rules.compresses_like_prose(prose[:60] * (len(prose) // 60), packer), size
        if size > 40:
            noise = rnd.randbytes(len(prose))
            assert not quality_rules.compresses_like_prose(noise, packer), size
            if size > 3000:
                assert not quality_rules.compresses_like_prose(prose[:len(prose) // 2] + noise[:len(prose) // 2], packer)
