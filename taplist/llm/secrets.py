"""Credentials in documents, told apart from widely copied examples by who else has them."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taplist.llm.common import read, stored

# What is reported, in this order for spans that start together: values assigned to a telling name,
# cloud access keys, long hexadecimal strings, and other random-looking values that only one owner has.
KINDS = ("assign", "access", "hex", "owned")
FEW_OWNERS = 1
FEW_REPOSITORIES = 1

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_OTHER = re.compile(r"[A-Za-z0-9+/_=-]{20,}")


def looks_random(value: str) -> bool:
    """Whether a value has letters, digits and the variety of characters that generated credentials have."""
    return len(value) >= 12 and len(set(value)) >= 9 and bool(re.search("[0-9]", value)) and bool(re.search("[A-Za-z]", value))


def find_candidates(text: str) -> list[tuple[int, int, int, str]]:
    """``(start, kind, end, value)`` in the order of start and kind; offsets count code points."""
    found = [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    certain = list(found)
    found += [(m.start(), 3, m.end(), m[0]) for m in _OTHER.finditer(text)
              if looks_random(m[0]) and not any(a < m.end() and m.start() < b for a, _, b, _ in certain)]
    return sorted(found)


def _listed(found: list[tuple[int, int, int, str]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b, _ in found)


def scan_secrets(docs: DataFrame, owner_col: str, repository_col: str, few_owners: int = FEW_OWNERS,
                 few_repositories: int = FEW_REPOSITORIES) -> DataFrame:
    """Secrets of every row of ``docs`` (``doc_id``, ``text``).

    Columns: the number of spans by pattern (``n_assign, n_access, n_hex``), ``base_sha256``
    over those spans, ``spans`` with all of them, and how many values are live-looking (``n_live``) or copied
    examples (``n_examples``).

    Values leave the text scan as hashes only.  Over the whole corpus each hash is counted by distinct
    repository and owner.  A value that more than ``few_owners`` owners have in more than
    ``few_repositories`` repositories is an example; any other random-looking value looks live.  Live-looking values without a telling name or
    form are added to the spans as ``owned``.  Null texts are empty; a null owner or repository counts as one of its own.
    """
    spans = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("stop", pa.int32()), ("hash", pa.int64()), ("random", pa.bool_())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, rows = ([], [], []), [], []
            for text in batch.column(3).to_pylist():
                found = find_candidates(text or "")
                base = [f for f in found if f[1] < 3]
                for k in range(3):
                    counts[k].append(sum(f[1] == k for f in base))
                digests.append(hashlib.sha256(_listed(base).encode()).hexdigest())
                rows.append([{"start": a, "kind": k, "stop": b, "random": looks_random(v),
                              "hash": int.from_bytes(hashlib.sha256(v.encode()).digest()[:8], "big", signed=True)} for a, k, b, v in found])
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *(pa.array(c, pa.int64()) for c in counts), pa.array(digests, pa.string()), pa.array(rows, spans)],
                                             names=["doc_id", "owner", "repository", "n_assign", "n_access", "n_hex", "base_sha256", "found"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col(owner_col).cast("string").alias("owner"), F.col(repository_col).cast("string").alias("repository"), "text")
    rows = texts.mapInArrow(scan, f"doc_id {kind}, owner string, repository string, n_assign long, n_access long, n_hex long, base_sha256 string, "
                                  "found array<struct<start:int,kind:int,stop:int,hash:long,random:boolean>>")
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "secret-candidates")
    values = rows.select("row", "owner", "repository", F.explode("found").alias("f")).select("row", "owner", "repository", "f.*")
    places = values.groupBy("hash", "owner", "repository").agg(F.lit(1).alias("one")).groupBy("hash", "owner").agg(F.count("*").alias("n"))
    spread = stored(places.groupBy("hash").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories")), "secret-owners")
    example = (F.col("owners") > few_owners) & (F.col("repositories") > few_repositories)
    live = F.col("random") & ~example
    name = F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1)
    span = F.struct("start", "kind", "stop", F.concat_ws(":", name, "start", "stop").alias("name"))
    judged = values.drop("owner", "repository").join(spread, "hash").groupBy("row").agg(
        F.collect_list(F.when((F.col("kind") < 3) | live, span)).alias("spans"),
        F.sum(live.cast("long")).alias("n_live"), F.sum(example.cast("long")).alias("n_examples"))
    listed = F.array_join(F.transform(F.sort_array("spans"), lambda s: s["name"]), ",")
    return rows.drop("found").join(judged, "row", "left").select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", F.coalesce(listed, F.lit("")).alias("spans"),
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_live", "n_examples")))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document; its source is the owner, and each document a repository of that owner.

    One document that a second source mirrors makes two repositories, which is no wide copying yet.
    """
    return scan_secrets(read(spark, folder, "documents"), owner_col="source", repository_col="doc_id", few_repositories=2)
