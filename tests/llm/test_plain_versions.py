"""Training-data jobs against plain versions that handle one text at a time, on random texts made up for the tests."""

import hashlib
import random
import re

import pytest
import xxhash

from taplist.llm import archives, chat, decontamination, mixing, secrets, simhash, token_shards

BLANK = "[^\x20\x09-\x0d]+"


def texts(seed, pieces, count=60, longest=80):
    rng = random.Random(seed)
    return [None, "", " "] + ["".join(rng.choice(pieces) for _ in range(rng.randint(1, longest))) for _ in range(count)]


def table(spark, rows, name="text"):
    return spark.createDataFrame(list(enumerate(rows)), f"doc_id long, {name} string")


def test_fingerprints_and_links(spark):
    docs = texts(1, ["Ab ", "cd ", "é ", "\n", "\x0b", "\xa0", "x" * 9 + " "], longest=12)
    docs += [d for d in docs if d]

    def plain(text):
        words = re.findall(BLANK, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = [plain(d) for d in docs]
    component = list(range(len(docs)))
    for _ in docs:
        component = [min(c for c, q in zip(component, prints) if (p ^ q).bit_count() <= 4) for p in prints]
    got = {r.doc_id: r for r in simhash.near_duplicates(table(spark, docs)).collect()}
    assert [(got[i].fingerprint, got[i].component_id) for i in range(len(docs))] == [(f"{p:016x}", c) for p, c in zip(prints, component)]


@pytest.mark.parametrize("filter_bits", [(22, 28), (15, 15)])
def test_contaminated_words(spark, monkeypatch, filter_bits):
    monkeypatch.setattr(decontamination, "_FILTER_BITS", filter_bits)
    pieces = ["one ", "Two ", "three-", "é,", "5 ", "six\n"]
    items, docs = texts(2, pieces, 25, 14), texts(3, pieces, 40, 300)

    def words(text):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {i: {tuple(w[k : k + 10]) for k in range(max(len(w) - 9, 1))} for i, w in enumerate(map(words, items)) if w}
    got = {r.doc_id: r for r in decontamination.contamination(table(spark, docs), table(spark, items).withColumnRenamed("doc_id", "item_id")).collect()}
    for i, own in enumerate(map(words, docs)):
        hit, found = set(), set()
        for item, wanted in windows.items():
            for window in wanted:
                for k in range(len(own) - len(window) + 1):
                    if tuple(own[k : k + len(window)]) == window:
                        hit.update(range(k, k + len(window)))
                        found.add(str(item))
        assert (got[i].n_words, got[i].n_hit, got[i].n_items) == (len(own), len(hit), len(found))
        assert got[i].item_ids == sorted(found)


def test_base_spans_of_secrets(spark):
    # Credentials made up for the test.
    docs = texts(4, ["password", "Token", "api_key", "=", ": ", '"', "abc123", "AKIA", "QWERTY1234567890", "0123456789abcdef", " ", "ſecret", "é"], 150, 12)
    rows = [(i, d, "s") for i, d in enumerate(docs)]
    found = secrets.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"), "source", "doc_id").collect()
    by_id = {r.doc_id: r for r in found}
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for i, text in enumerate(docs):
        text = text or ""
        spans = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in assign.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert by_id[i].base_sha256 == hashlib.sha256(",".join(s for _, _, s in sorted(spans)).encode()).hexdigest()


def test_conversation_digests(spark):
    # Chat turns made up for the test.
    pieces = ["<|im_end|>", "<|im_start|>", "<\\|", "\\", "assistant\n", "hi ", "é", "\n"]
    said = texts(5, pieces, 80, 6)
    rng = random.Random(6)
    rows = [(i // 4, i % 4, rng.choice(["user", "assistant", None]), t) for i, t in enumerate(said)]
    shuffled = spark.createDataFrame(rng.sample(rows, len(rows)), "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(chat.threads(shuffled))).collect()}
    for conv in {r[0] for r in rows}:
        own = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        learned = "".join(text for role, text in own if role == "assistant")
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert (got[conv].n_turns, got[conv].loss_chars, got[conv].loss_sha256) == (len(own), len(learned), digest(learned))
        assert got[conv].turns_sha256 == digest("".join(f"{role}\n{text}\n" for role, text in own))
    assert chat.format_conversations(chat.threads(shuffled.limit(0))).count() == 0


@pytest.mark.parametrize("chunk_bytes", [7, 1 << 20])
def test_archived_payloads_in_chunks(spark, scratch, chunk_bytes):
    html = [None, "", "é" * 700, "é" * 700, "short", "short", "x" * 5000]
    pages = spark.createDataFrame([(i, "http://a/", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    chunks = archives.read_chunks(archives.write_archives(pages, f"file://{scratch}"), chunk_bytes).collect()
    assert all(len(r.data) <= chunk_bytes for r in chunks)
    payload = {}
    for r in sorted(chunks, key=lambda r: (r.page_id, r.chunk)):
        payload[r.page_id, r.record_type] = payload.get((r.page_id, r.record_type), b"") + bytes(r.data)
    want = {(i, "response"): (h or "").encode() for i, h in enumerate(html)}
    want[2, "revisit"] = want.pop((2, "response")) and b""
    assert payload == want


def test_mix_does_not_depend_on_the_number_of_buckets(spark, monkeypatch):
    rows = [(i % 90, t, ("a", "a", "b", None)[i % 4]) for i, t in enumerate(texts(8, ["one ", "two\n"], 100, 40))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = lambda: sorted((str(r) for r in mixing.mix_sources(docs).collect()))
    usual = mixed()
    monkeypatch.setattr(mixing, "_LEAST_BITS", 1)
    assert mixed() == usual
    monkeypatch.setattr(mixing, "_BUCKET_ROWS", 8)
    assert mixed() == usual


@pytest.mark.parametrize("most_tasks", [3, 20_000])
def test_every_slot_reads_back(spark, scratch, monkeypatch, most_tasks):
    monkeypatch.setattr(token_shards, "_MOST_TASKS", most_tasks)
    docs = texts(7, ["word ", "é", "\n\n", "42 ", "汉"], 50, 30)
    docs[5] = "long " * 20_000
    table(spark, docs).write.parquet(f"{scratch}/documents.parquet")
    ranks = token_shards.load_ranks()
    index = token_shards.write_shards(spark.read.parquet(f"{scratch}/documents.parquet"), f"file://{scratch}/shards", ranks, stride=7).collect()
    coder = token_shards.Tokenizer(ranks)
    assert sorted(r.slot for r in index) == list(range(len(docs)))
    for r in index:
        tokens = token_shards.read_sequence(f"file://{scratch}/shards", r.slot, stride=7).tolist()
        assert tokens[-1] == coder.end and len(tokens) == r.n_tokens and coder.coder.decode(tokens[:-1]) == (docs[r.doc_id] or "")
