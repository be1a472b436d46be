"""Byte-pair encoding that reuses chunks shared by documents.

A rolling hash cuts texts where their content says so, hence a passage that many
documents hold is cut into the same chunks everywhere.  Documents that are alike are
sent to the same task, which encodes each distinct chunk once.  A cut can fall inside a
word, so the tokens next to it may be wrong: the text around each cut is encoded again,
out to the nearest places on both sides where no token can cross.  The result equals
encoding the whole text.
"""

from __future__ import annotations

import json
import os
import pickle
import re
from collections import OrderedDict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viroscope.llm.arrays import rolling
from viroscope.llm.storage import read

# how byte-level vocabularies split a text before merging
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WINDOW = 24                 # bytes that decide about a cut
CHUNK = 2048                # bytes between cuts, on average
LEAST = 256                 # bytes between cuts, at least
CACHE = 16 << 20            # bytes of chunks that a task remembers

# A space after a visible ASCII character always starts a new token.
_first_gap = re.compile(rb"[\x21-\x7e](?= )")
_last_gap = re.compile(rb"(?s:.*)[\x21-\x7e](?= )")


def read_vocabulary(path: str) -> str:
    """Contents of a byte-level BPE file in the JSON format of the tokenizers library."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    found = json.loads(text)
    if found["model"]["type"] != "BPE" or found["pre_tokenizer"] != {
            "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}:
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    if any(re.search(r"\s", t["content"]) for t in found["added_tokens"]):
        raise ValueError(f"{path} has a special token with white space, which chunks could cut")
    return text


def default_vocabulary() -> str:
    """``byte_bpe_50k.json`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=2)
def _tables(vocabulary: str) -> tuple[bytes, list[bytes]]:
    """What an encoder needs, in few bytes, and the bytes of every token id.

    Workers get these instead of the vocabulary, which takes much more room once it is parsed.
    """
    found = json.loads(vocabulary)
    # the format writes bytes as printable characters: those that are printable stand for
    # themselves, the others follow from code point 256 on
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in plain} | {
        chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {t["content"]: t["id"] for t in found["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in found["model"]["vocab"].items() if token not in special}
    by_id = {i: b for b, i in ranks.items()} | {i: t.encode() for t, i in special.items()}
    return (pickle.dumps((ranks, special)),
            [by_id.get(i, b"") for i in range(max(by_id) + 1)])


@lru_cache(maxsize=2)
def _encoding(tables: bytes) -> tiktoken.Encoding:
    ranks, special = pickle.loads(tables)
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def cuts(data: bytes) -> tuple[list[int], int]:
    """Where to cut a text, and a fingerprint that similar texts are likely to share."""
    hashes = rolling(np.frombuffer(data, np.uint8), WINDOW)
    if not len(hashes):
        return [], int.from_bytes(data[:7], "little")
    found = np.flatnonzero(hashes < np.uint64(2**64 // CHUNK))
    key = int(hashes[found].min() if len(found) else hashes.min()) >> 1
    places, last = [], 0
    for at in (found + WINDOW).tolist():
        if at - last >= LEAST and at < len(data) and data[at] & 0xC0 != 0x80:     # never inside a character
            places.append(at)
            last = at
    return places, key


class ChunkEncoder:
    """Encodes texts, remembering the tokens of chunks."""

    def __init__(self, vocabulary: str | bytes, cache: int = CACHE):
        self.encoding = _encoding(_tables(vocabulary)[0] if isinstance(vocabulary, str) else vocabulary)
        self.chunks: OrderedDict[bytes, tuple] = OrderedDict()
        self.room = cache
        self.reused = 0

    def _ids(self, data: bytes) -> np.ndarray:
        return np.array(self.encoding.encode(data.decode(), allowed_special="all"), "<u4")

    def _chunk(self, data: bytes) -> tuple[int, int, np.ndarray]:
        """The first and last safe place of a chunk and the tokens between them."""
        known = self.chunks.get(data)
        if known:
            self.chunks.move_to_end(data)
            self.reused += 1
            return known
        first = _first_gap.search(data)
        if not first:
            return 0, 0, np.empty(0, "<u4")
        last = _last_gap.match(data).end()
        known = first.end(), last, self._ids(data[first.end():last])
        self.chunks[data] = known
        self.room -= 2 * len(data)
        while self.room < 0:
            self.room += 2 * len(self.chunks.popitem(last=False)[0])
        return known

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a text; none for null."""
        data = (text or "").encode()
        places = cuts(data)[0]
        if not places:
            return self._ids(data)
        found, loose = [], b""          # loose: text whose tokens the next cut may still change
        for start, end in zip([0, *places], [*places, len(data)]):
            chunk = data[start:end]
            first, last, ids = self._chunk(chunk)
            if first:
                found += [self._ids(loose + chunk[:first]), ids]
                loose = chunk[last:]
            else:
                loose += chunk
        return np.concatenate([*found, self._ids(loose)])


def _with(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values],
                                      schema=pa.schema([*batch.schema, (name, values.type)]))


def _texts(packed: list[bytes | None], tokens: list[bytes]) -> pa.Array:
    return pa.array([None if ids is None else b"".join(
        map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace") for ids in packed], pa.string())


def encode(docs: DataFrame, vocabulary: str, text: str = "text", decoded: bool = False) -> DataFrame:
    """Add ``ids``: each text's token ids, packed as little-endian unsigned 32-bit integers.

    With ``decoded`` a column of that name has the text that the ids stand for, as :func:`decode` gives it; the
    worker that encoded a text decodes it too.

    ``vocabulary`` comes from :func:`read_vocabulary`.  Strings of special tokens in a
    text give those tokens.  A null or empty text has no tokens; repeated rows are
    encoded alike.  A column ``ids`` of ``docs`` is replaced.
    """
    docs = docs.drop("ids", *["decoded"] * decoded)
    shared = docs.sparkSession.sparkContext.broadcast(_tables(vocabulary)[:1 + decoded])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            yield _with(batch, "_route", pa.array([cuts((v.as_py() or "").encode())[1] for v in column], pa.int64()))

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(shared.value[0])
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            ids = [encoder.encode(v.as_py()).tobytes() for v in column]
            batch = _with(batch, "ids", pa.array(ids, pa.binary()))
            yield _with(batch, "decoded", _texts(ids, shared.value[1])) if decoded else batch

    routed = docs.mapInArrow(route, T.StructType([*docs.schema.fields, T.StructField("_route", T.LongType())]))
    # rebalancing keeps equal routes together but splits partitions that grow too large
    together = docs.sparkSession.sql("SELECT /*+ REBALANCE(_route) */ * FROM {routed}", routed=routed).drop("_route")
    added = [T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())][:1 + decoded]
    return together.mapInArrow(tokens, T.StructType([*docs.schema.fields, *added]))


def decode(encoded: DataFrame, vocabulary: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``: the text of packed token ids, special tokens included; null for null."""
    encoded = encoded.drop("decoded")
    shared = encoded.sparkSession.sparkContext.broadcast(_tables(vocabulary)[1])

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _with(batch, "decoded", _texts(batch.column(batch.schema.get_field_index(ids)).to_pylist(), shared.value))

    return encoded.mapInArrow(texts, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())]))


def encode_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode all ``documents``; digests show whether two runs agree.

    ``tokenizer`` is a vocabulary file; see :func:`default_vocabulary`.
    """
    vocabulary = read_vocabulary(tokenizer or default_vocabulary())
    return encode(read(spark, folder, "documents").select("doc_id", "text"), vocabulary, decoded=True).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
