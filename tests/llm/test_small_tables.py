"""The training-data jobs on small tables made up for the tests: nulls, empty texts, copies and clashing column names."""

import random

import numpy as np
import pytest

from taplist.llm import archives, chat, decontamination, embeddings, mixing, quality, secrets, simhash, token_shards, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, component_id int, target int"


def documents(spark, texts, sources=None):
    rows = [(i, t, "en", (sources or ["a"] * len(texts))[i], len(t or ""), "r", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n))


def test_near_duplicates_match_brute_force_also_in_crowded_buckets(spark):
    base = words(200, 1)
    texts = [base, base, base + " extra", None, "", words(50, 2), words(3, 3)] + [words(200, 1).replace(w, "x", 1) for w in base.split()[:12]]
    docs = documents(spark, texts)
    prints = [simhash.fingerprint((t or "").encode()) for t in texts]
    want = list(range(len(texts)))
    for _ in texts:
        want = [min(want[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= simhash.MAX_BITS) for p in prints]
    for largest in (4096, 2):
        got = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs, largest_bucket=largest).collect()}
        assert [got[i] for i in range(len(texts))] == want
    kept = simhash.one_per_component(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(want)


def test_contamination_counts_the_words_under_benchmark_windows(spark):
    item = words(14, 5)
    docs = documents(spark, [words(20, 6) + " " + item.upper() + " end", item.rsplit(" ", 5)[0], None, "", words(30, 7)])
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    rows = {r.doc_id: r for r in decontamination.contamination(docs, items).collect()}
    assert [(rows[i].n_words, rows[i].n_hit, rows[i].n_items) for i in range(5)] == [(35, 14, 1), (9, 0, 0), (0, 0, 0), (0, 0, 0), (30, 0, 0)]
    kept = decontamination.without_benchmark(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2, 3, 4}


def test_mix_reaches_targets_and_repeats_whole_documents(spark):
    docs = documents(spark, [words(10 + i % 7, i) for i in range(60)] + [None], [("a", "b", None)[i % 3] for i in range(61)])
    rows = mixing.mix_sources(docs).select("row.source", "size", "source_size", "target", "taken").collect()
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1 and sum(r["size"] for r in own) == own[0].source_size
        assert all(r.taken <= 2 * r["size"] for r in own)
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_secrets_keep_base_spans_and_add_values_of_one_owner(spark):
    # Credentials made up for the test.
    own, copied = "Zq8Lm2Xw9Rt4Vb7Np1Ks5", "Hy3Gd6Fj0Ua8Ec2Ow7Ti4"
    docs = documents(spark, [f"password = hunter22 {own}", copied, copied, None], ["a", "a", "b", None])
    rows = {r.doc_id: r for r in secrets.scan_secrets(docs, "source", "doc_id").collect()}
    assert rows[0].spans == "assign:0:19,owned:20:41" and rows[0].n_assign == 1
    assert rows[1].spans == "" and rows[1].n_examples == 1 and rows[3].spans == ""


def test_best_branch_of_a_reply_tree_reads_back(spark):
    # Chat turns made up for the test.
    tricky = r"a <|im_end|> b <\|im_start|>"
    rows = [("t", "1", None, "user", tricky, 0.0), ("t", "2", "1", "assistant", "bad", 1.0), ("t", "3", "1", "assistant", tricky, 2.0), ("t", "4", "3", None, None, None)]
    messages = spark.createDataFrame(rows, "tree string, message string, parent string, role string, text string, score double")
    (best,) = chat.format_conversations(messages).collect()
    assert chat.read_turns(best.formatted) == [("user", tricky), ("assistant", tricky), ("", "")]
    (span,) = best.loss_spans
    assert chat.unescape(best.formatted[span.start : span.stop]) == tricky


def test_vectors_link_by_cosine_only(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.1]), (2, [0.0, 1.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [1.0, 0.0]), (7, [1.0])]
    got = {r.vec_id: r for r in embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    assert {i: (r.n_links, r.component_id) for i, r in got.items()} == {0: (2, 0), 1: (2, 0), 2: (0, 2), 3: (0, 3), 4: (0, 4), 5: (0, 5), 6: (2, 0), 7: (0, 7)}


@pytest.mark.parametrize("cosine", [0.9, 0.7])
def test_vector_links_match_brute_force_across_cells(spark, cosine):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(300, 16))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    aside = rng.normal(size=base.shape)
    aside -= (aside * base).sum(axis=1, keepdims=True) * base
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    near = cosine + 0.002
    x = np.concatenate([base, near * base + np.sqrt(1 - near**2) * aside, base[:20]])
    linked = (x @ x.T) / np.outer(*[np.linalg.norm(x, axis=1)] * 2) >= cosine
    component = np.arange(len(x))
    while (lower := np.where(linked, component, len(x)).min(axis=1)).tolist() != component.tolist():
        component = lower
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    for block_rows in (16, 150, 8192):
        got = sorted(embeddings.near_vectors(vectors, cosine, block_rows=block_rows).collect())
        assert [(r.n_links, r.component_id, r.kept) for r in got] == [(n - 1, c, c == i) for i, (n, c) in enumerate(zip(linked.sum(axis=1), component))]


@pytest.mark.parametrize("n", [1, 2, 5, 64, 1000])
def test_slots_are_a_permutation(n):
    assert sorted(token_shards.permuted(np.arange(n), n, key=3)) == list(range(n))


def test_word_beginnings_are_marked_when_distinct_words_share_them():
    assert toxicity.text_terms("Farming farmings farming !!") == {"farming", "farmings", "!!", "farmi*", "farmi**", "farmin*", "farmin**", "farming*"}


def test_toxicity_chain_learns_from_labels_and_keeps_clean_rows(spark):
    # Insults made up for the test.
    texts = [words(40, i) + (" grobnik" if i % 3 == 0 else "") for i in range(90)] + [None, ""]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(60)] + [(None, 1, 1), (61, None, 0)], "doc_id long, quality int, toxic int")
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in range(92) if i >= 90 or i % 3}
    assert toxicity.without_toxic(docs.limit(0), labels.limit(0)).count() == 0


def test_quality_learns_from_every_unlabelled_document(spark, scratch):
    ids = [r.id for r in spark.range(100, 9100).selectExpr("id", "xxhash64(id) AS h").orderBy("h").collect()]
    last = set(ids[-200:])  # they alone tell that pages of source "b" are poor
    good, poor = words(12, 21), words(12, 22)
    rows = [(i, good if i % 2 else poor, "en", "a", 80) for i in range(100)]
    rows += [(i, poor if i in last else None, "en", "b" if i in last else "a", 80) for i in ids]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    scored = {r.doc_id: r for r in quality.document_quality(spark, scratch).collect()}
    assert len(scored) == len(rows) and scored[1].keep and not scored[0].keep
    assert scored[ids[-1]].page < scored[0].page - 0.1  # the same text from source "a"


def test_a_mirrored_document_keeps_its_live_credential(spark, scratch):
    # Credentials made up for the test.
    mirrored, copied = "Zq8Lm2Xw9Rt4Vb7Np1Ks5", "Hy3Gd6Fj0Ua8Ec2Ow7Ti4"
    documents(spark, [mirrored, mirrored, copied, copied, copied], ["a", "b", "a", "b", "c"]).write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: (r.spans, r.n_live, r.n_examples) for r in secrets.document_secrets(spark, scratch).collect()}
    assert rows == {0: ("owned:0:21", 1, 0), 1: ("owned:0:21", 1, 0), 2: ("", 0, 1), 3: ("", 0, 1), 4: ("", 0, 1)}


def test_archives_store_every_payload_of_a_repeated_page_id(spark, scratch):
    shared, other = "a" * 2000, "b" * 2000
    pages = spark.createDataFrame([(1, "u", shared), (1, "u", other), (2, "v", shared)], "page_id long, url string, html string")
    read = archives.read_chunks(archives.write_archives(pages, f"file://{scratch}")).collect()
    assert sorted((r.page_id, r.record_type, bytes(r.data)) for r in read) == [
        (1, "response", other.encode()), (1, "revisit", b""), (2, "response", shared.encode())]


def test_clean_documents_without_an_id_stay(spark):
    item = words(14, 5)
    docs = spark.createDataFrame([(None, item), (None, words(30, 7)), (1, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert {r.text for r in decontamination.without_benchmark(docs, items).collect()} == {words(30, 7), None}
