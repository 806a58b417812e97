"""Pack documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum
of squared piece lengths).  Pieces are placed longest first.  Of the sequences
that can take a piece under every constraint, the one whose residual vector is
smallest afterwards gets it; if there is none, a new one is opened.

A document is its token ids and a closing id.  Only a document that no sequence
can take whole is cut, into pieces of the longest length that meets both the token
and the attention capacity; the first piece may be shorter.  A null
text is an empty document, which still has its closing id.

Pieces are dealt at random into shards of bounded size, each packed by one task,
so every shard leaves at most a few sequences partly filled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.common import keep, table
from keyedflow.llm.tokens import Encoder, vocabulary

SHARD = 20_000
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids array<int>"


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds; by default only the tokens bind."""

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None

    def longest(self) -> int:
        """Tokens of the longest piece that an empty sequence can take."""
        if any(c is not None and c < 1 for c in (self.tokens, self.documents, self.attention)):
            raise ValueError(f"a sequence must hold at least one token: {self}")
        return self.tokens if self.attention is None else min(self.tokens, isqrt(self.attention))

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], dtype=np.float64)


# Weights of the residual norm: a full sequence matters most.
WEIGHTS = np.array([1.0, 0.01, 0.01])


def best_fit(lengths: np.ndarray, capacity: Capacity) -> np.ndarray:
    """The sequence number of every piece; ``lengths`` falls."""
    full = capacity.vector()
    room = np.zeros((len(lengths), 3))
    place = np.empty(len(lengths), dtype=np.int64)
    opened = 0
    for i, n in enumerate(lengths.tolist()):
        need = np.array([n, 1, n * n], dtype=np.float64)
        # Sequences whose tokens are used up stay in the table but never fit.
        fits = np.flatnonzero((room[:opened] >= need).all(axis=1)) if n < capacity.tokens else ()
        if len(fits):
            left = (room[fits] - need) / full
            at = fits[np.argmin((left * left) @ WEIGHTS)]
        else:
            at, opened = opened, opened + 1
            room[at] = full
        room[at] -= need
        place[i] = at
    return place


def token_pieces(docs: DataFrame, path: str, capacity: Capacity, closing_id: int = 0) -> DataFrame:
    """Encode documents (doc_id, text) and cut them into pieces, with their token ids."""
    size = capacity.longest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(path)
        for batch in batches:
            rows, encoded = [], []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder(batch.column(1).to_pylist()), strict=True):
                ids = np.append(ids, np.uint32(closing_id))
                encoded.append(ids.astype(np.int32))
                n = len(ids)
                start, end = 0, n % size or size
                piece = 0
                while start < n:
                    rows.append((doc_id, piece, start, end - start, crc32(ids[start:end])))
                    piece, start, end = piece + 1, end, end + size
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            # The pieces of a batch follow each other and leave no id out.
            ends = np.cumsum([0, *arrays[3].to_numpy()], dtype=np.int32)
            arrays.append(pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, dtype=np.int32), *encoded])))
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, PIECES)


def pack(docs: DataFrame, path: str, capacity: Capacity = Capacity()) -> DataFrame:
    """Every piece with its sequence_id, its offset in that sequence and its token ids."""
    pieces = keep(token_pieces(docs, path, capacity).withColumn("row_no", F.monotonically_increasing_id()), "token-pieces")
    shards = -(-pieces.count() // SHARD) or 1

    def pack_shard(key: tuple, shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["length", "row_no"], ascending=[False, True], ignore_index=True)
        place = best_fit(shard["length"].to_numpy(), capacity)
        shard["sequence_id"] = key[0] * (1 << 32) + place
        shard["offset"] = shard.groupby("sequence_id")["length"].cumsum() - shard["length"]
        return shard[["row_no", "sequence_id", "offset"]]

    # Lengths are enough to place the pieces; the ids join them afterwards.
    dealt = pieces.select("row_no", "length", F.pmod(F.xxhash64("row_no"), F.lit(shards)).alias("shard"))
    places = dealt.groupBy("shard").applyInPandas(pack_shard, "row_no bigint, sequence_id bigint, offset bigint")
    return pieces.join(places, "row_no").select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "ids")


def pack_documents(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return pack(table(spark, folder, "documents"), path or vocabulary())
