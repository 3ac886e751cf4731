"""Byte-level BPE: whole texts to token ids with the tiktoken library and a local rank file, and ids back to bytes."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from taplist.llm.common import read

RANKS = "byte_bpe_multi_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""  # the vocabulary's split pattern
BATCH_ROWS = 256
BLOCK_CHARS = 65_536  # longer texts are split near every so many characters
LONG_BLANK = 4096  # white space this long is encoded outside the split pattern, which would overflow its stack

_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # Unicode's White_Space, as the pattern's \s
_LONG_BLANK = re.compile(f"[{_BLANK}]{{{LONG_BLANK},}}")
# No match of the pattern runs on from a visible character to white space, or from a Chinese character to a mark.
_SAFE = re.compile(f"(?<=[^{_BLANK}])(?=[{_BLANK}])|(?<=[一-龥])(?=[、。，])")


def blocks(text: str, size: int = BLOCK_CHARS) -> Iterator[tuple[str, bool]]:
    """The text cut where a match of ``PATTERN`` ends anyway, each part with whether it is one single match.

    A part is about ``size`` characters long, and longer only where a text has no safe boundary.
    """
    start = 0
    for blank in [*(_LONG_BLANK.finditer(text) if len(text) >= LONG_BLANK else ()), None]:
        end = blank.start() if blank else len(text)
        while start < end:
            cut = _SAFE.search(text, start + size, end) if end - start > size else None
            stop = cut.start() if cut else end
            yield text[start:stop], False
            start = stop
        if blank:  # its last character belongs to the word that follows
            start = blank.end() - (blank.end() < len(text))
            yield text[blank.start() : start], True


class ByteTokenizer:
    """Encodes texts of any length exactly as the library encodes short ones, without special tokens."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.ranks = table
        self.split = tiktoken.Encoding("split", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})

    @cached_property
    def whole(self) -> tiktoken.Encoding:
        """Takes any text as a single match."""
        return tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=self.ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        parts = [(self.whole if single else self.split).encode_to_numpy(part, disallowed_special=()) for part, single in blocks(text)]
        return np.concatenate(parts) if parts else np.zeros(0, np.uint32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The raw bytes; a cut list of ids may end within a character."""
        return self.split.decode_bytes(ids.tolist())


_loaded: dict[bytes, ByteTokenizer] = {}


def tokenizer(ranks: bytes) -> ByteTokenizer:
    """One tokenizer per worker process, kept between tasks."""
    key = hashlib.sha256(ranks).digest()
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = ByteTokenizer(ranks)
    return _loaded[key]


def _few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in slices, so that a worker holds the tokens of few texts at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(start, BATCH_ROWS)


def encode_texts(texts: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``ids`` (the text's token ids) for every row of ``texts``.

    ``ranks`` is the content of a .tiktoken file.  Null and empty texts have no
    tokens.  Rows stay as they are: repeated rows and null ids are encoded too.
    """
    kind = texts.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tokenizer(ranks)
        for batch in _few_rows(batches):
            ids = [coder.encode(text or "") for text in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, ids)])
            flat = np.concatenate([np.zeros(0, np.uint32), *ids]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)], names=[id_col, "ids"])

    return texts.select(id_col, text_col).mapInArrow(encode, f"`{id_col}` {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: bytes, id_col: str = "doc_id") -> DataFrame:
    """``id_col``, ``ids`` and ``decoded`` (the bytes that the ids stand for) for every row that ``encode_texts`` returned."""
    kind = encoded.schema[id_col].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tokenizer(ranks)
        for batch in _few_rows(batches):
            decoded = [coder.decode(ids.values.to_numpy()) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], names=[id_col, "ids", "decoded"])

    return encoded.select(id_col, "ids").mapInArrow(decode, f"`{id_col}` {kind}, ids array<int>, decoded binary")


def token_digests(encoded: DataFrame, ranks: bytes, id_col: str = "doc_id") -> DataFrame:
    """Per row of ``encode_texts``: ``n_tokens`` and SHA-256 digests of the ids (four bytes each, low byte first) and of the bytes that they decode to."""
    kind = encoded.schema[id_col].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tokenizer(ranks)
        for batch in _few_rows(batches):
            ids = [row.values.to_numpy() for row in batch.column(1)]
            columns = [pa.array([len(row) for row in ids], pa.int64()), pa.array([hashlib.sha256(row.astype("<u4").tobytes()).hexdigest() for row in ids], pa.string()),
                       pa.array([hashlib.sha256(coder.decode(row)).hexdigest() for row in ids], pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[id_col, "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.select(id_col, "ids").mapInArrow(digest, f"`{id_col}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the bytes that they decode to."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        ranks = file.read()
    return token_digests(encode_texts(read(spark, folder, "documents"), ranks), ranks)
