"""Byte tokens, whitened vectors and hard negatives against plain versions, on small tables made up for the tests."""

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from pyspark.sql import functions as F

from taplist.llm import byte_tokens, hard_negatives, whitening


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_tokens.RANKS), "rb") as file:
        return file.read()


def mixed_text(rng, length):
    pieces = ["word", " word", "'s", "'", "  ", "\n", " \n\t", "　", "42", " 7", "…", "!?", "汉字。字", "、", "é", "é", "👍🏽", "\x1c", "\x85", "don't", "<|endoftext|>", " "]
    return "".join(rng.choice(pieces) for _ in range(length))


def test_split_texts_have_the_tokens_of_whole_texts(ranks):
    coder, rng = byte_tokens.ByteTokenizer(ranks), random.Random(3)
    for _ in range(300):
        text = mixed_text(rng, 60)
        plain = coder.split.encode_ordinary(text)
        parts = [(coder.whole if single else coder.split).encode_ordinary(p) for p, single in byte_tokens.blocks(text, size=rng.choice((1, 5, 20)))]
        assert sum(parts, []) == plain and coder.encode(text).tolist() == plain
        assert coder.decode(coder.encode(text)) == text.encode()


def test_long_white_space_is_one_match_and_leaves_its_last_character_to_the_next_word(ranks):
    coder = byte_tokens.ByteTokenizer(ranks)
    for text in ("a" + " " * 9000 + "b", "\n" * 9000, "a" + " \n" * 5000 + "b c", " " * 5000 + "\nx"):
        assert coder.encode(text).tolist() == coder.split.encode_ordinary(text)
    text = "a" + " " * 1_000_000 + "b"  # too long for the split pattern itself
    assert coder.decode(coder.encode(text)) == text.encode()


def test_document_tokens_round_trip(spark, tmp_path, ranks):
    rng = random.Random(5)
    texts = [None, "", "a", mixed_text(rng, 50_000), mixed_text(rng, 40), "same", "same"]
    rows = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(texts)] + [(None, "no id", [2])], "doc_id long, text string, ids array<int>")
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("plain", pat_str=byte_tokens.PATTERN, mergeable_ranks=table, special_tokens={})
    got = {r.doc_id: r for r in byte_tokens.document_tokens(spark, str(tmp_path)).collect()}
    for i, text in [*enumerate(texts), (None, "no id")]:
        ids = np.array(library.encode_ordinary(text or ""), "<u4")
        assert (got[i].n_tokens, got[i].ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    decoded = byte_tokens.decode_ids(byte_tokens.encode_texts(rows, ranks), ranks).where("doc_id is not null").collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in decoded} == {i: text or "" for i, text in enumerate(texts)}
    assert byte_tokens.encode_texts(rows.limit(0), ranks).count() == 0


@pytest.mark.parametrize("values", [[9, 5, 4.9999, 4.9998, 4.9997, 1, 0, 0], [3] * 6, [7, 0, 0], [2], [1e6, 5, 1e-3, 1e-6]])
def test_largest_components_match_a_dense_solver(values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values),) * 2))[0]
    matrix = turn * values @ turn.T
    matrix = (matrix + matrix.T) / 2
    for bound in (-1, 0.5, 4.99985, 6):
        assert whitening.count_above(matrix, bound) == sum(v > bound for v in values)
    found, vectors = whitening.largest_components(matrix, 4)
    k = min(4, len(values))
    assert np.allclose(found, sorted(values, reverse=True)[:k], rtol=1e-10, atol=1e-10 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(k), atol=1e-12) and np.allclose(matrix @ vectors, vectors * found, atol=1e-9 * max(values))


def test_whitening_matches_a_dense_version(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((200, 6)) * [3, 2, 1.5, 1, 0.5, 0.1] @ np.linalg.qr(rng.standard_normal((6, 6)))[0]).tolist()
    odd = [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, [float("inf")] + [0.0] * 5), (904, [1.0]), (905, []), (None, vectors[0])]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(500 + i, v) for i, v in enumerate(vectors[:50])] + odd
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, x string")
    got = whitening.whiten(table).collect()
    x = np.floor(np.array(vectors) * 256).astype(int)
    fit = np.unique(x, axis=0)
    n, centred = len(fit), fit - fit.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 4 * 251 and {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-9
    for r in got:
        vector = x[0 if r.vec_id is None else r.vec_id % 500]
        assert r.deviation == sum(int(d) ** 2 for d in n * vector - fit.sum(axis=0))
        assert abs(r.explained - values[-r.component] / values.sum()) < 1e-12
        assert abs(abs(r.whitened) - abs((vector - fit.mean(axis=0)) @ directions[:, -r.component]) / values[-r.component] ** 0.5) < 1e-9
    assert whitening.whiten(table.limit(0)).count() == 0 and whitening.whiten(table.where("vec_id = 3")).count() == 0


def plain_negatives(rows, is_anchor):
    """All pairs compared one by one."""
    out = []
    for a, label, x in rows:
        if not is_anchor(a):
            continue
        scored = [(-sum(p * q for p, q in zip(x, y)), i, other) for i, other, y in rows]
        positives = sorted(s for s in scored if s[2] == label and s[1] != a)[:5]
        for p, positive, _ in positives:
            fit = sorted(s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p)[:3]
            out += [(a, positive, k + 1, i, -p, -s) for k, (s, i, _) in enumerate(fit)]
    return sorted(out)


@pytest.mark.parametrize("scale", [1, 30])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, scale):
    rng = np.random.default_rng(4)
    vectors = np.round(rng.standard_normal((240, 11)) * scale, 1)
    vectors[100:130] = vectors[10:40]  # equal vectors give equal scores
    rows = [(i - 20, int(rng.integers(0, 3)) if i % 3 else 0, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None, rows[0][2]), (905, 1, None), (910, 1, [float("nan")] * 11), (915, 1, [None] * 11), (920, 1, [1.0]), (None, 1, rows[0][2]), rows[5]]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>").withColumn("rank", F.lit("x"))
    whole = [(i, label, np.floor(np.array(v) * 256).astype(int).tolist()) for i, label, v in rows]
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 20)
    monkeypatch.setattr(hard_negatives, "STRIP_ROWS", 50)
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 5 == 0).collect()
    assert sorted(map(tuple, got)) == plain_negatives(whole, lambda i: i % 5 == 0) and got
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0
