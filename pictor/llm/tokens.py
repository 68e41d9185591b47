"""Byte-level BPE encoding and decoding of whole texts with a local rank file.

The rank file's bytes travel with the job, so workers need neither a network nor a
copy of the file.  Token ids are kept as one binary value per text (little-endian
unsigned 32-bit integers, ``numpy.frombuffer(value, "<u4")``), which is half the size of
an array column of longs and can be hashed or sliced by Spark itself.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pictor.session import prepare_workers
from pictor.tables import read_table

# The pre-splitting pattern that belongs to the rank files.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Texts are encoded in pieces of about this many characters.
PIECE_CHARS = 65_536

# Every match of the pattern ends where a white-space run follows a visible character,
# so cutting there never changes the tokens.
_SAFE_CUT = re.compile(r"(?<=\S)(?=\s)")
_encoders: dict[int, object] = {}


def _encoder(ranks: bytes):
    """The worker's encoder for these ranks, built once per process."""
    key = hash(ranks)
    if key not in _encoders:
        import tiktoken
        merges = {base64.b64decode(token): int(rank)
                  for token, rank in map(bytes.split, ranks.splitlines()) if token}
        _encoders[key] = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN,
                                           mergeable_ranks=merges, special_tokens={})
    return _encoders[key]


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cuts a long text where encoding the pieces gives the tokens of the whole."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(encoder, text: str) -> bytes:
    """The text's token ids as little-endian unsigned 32-bit integers."""
    return b"".join(np.array(encoder.encode_ordinary(piece), "<u4").tobytes()
                    for piece in safe_pieces(text))


def encode(text: Column, ranks: bytes) -> Column:
    """Token ids of every text as a binary column; null and empty texts have none."""
    @F.arrow_udf("binary")
    def token_ids(texts: pa.Array) -> pa.Array:
        encoder = _encoder(ranks)
        return pa.array((encode_text(encoder, value.as_py() or "") for value in texts),
                        pa.binary())
    return token_ids(text)


def decode(ids: Column, ranks: bytes) -> Column:
    """The raw bytes that the ids stand for; null ids decode to no bytes.

    Bytes rather than text, because a slice of a token sequence may start or end inside
    a character.
    """
    @F.arrow_udf("binary")
    def raw_bytes(values: pa.Array) -> pa.Array:
        encoder = _encoder(ranks)
        return pa.array(
            (encoder.decode_bytes(np.frombuffer(value.as_py() or b"", "<u4").tolist())
             for value in values), pa.binary())
    return raw_bytes(ids)


def read_ranks(path: str | None = None) -> bytes:
    """The bytes of a rank file; by default the multilingual one in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    with open(path, "rb") as file:
        return file.read()


def tokenize(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Adds ``token_ids`` and ``decoded`` (both binary) to documents with a ``text``.

    All rows and other columns stay, apart from earlier columns of these two names.
    """
    prepare_workers(docs.sparkSession)
    encoded = docs.withColumn("token_ids", encode(F.col("text"), ranks))
    return encoded.withColumn("decoded", decode(F.col("token_ids"), ranks))


def token_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, one row per document."""
    return tokenize(docs.select("doc_id", "text"), ranks).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document and proves the round trip by the digest of the decoded bytes."""
    return token_digests(read_table(spark, folder, "documents"), read_ranks())
