"""Count and encode tokens with public tokenizer files.

Texts reach the tokenizer in Arrow batches of even size.  A byte-level BPE
vocabulary is read from its file into tiktoken, which gives the same ids in a
quarter of the time.  No token of such a vocabulary crosses the place before a
space that a visible character follows, so long texts are cut there and encoded
in parts.  Other vocabularies run in their own library, on whole texts.

A null text counts as empty.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.common import table

BATCH_CHARS = 1 << 20
PART_CHARS = 1 << 16
SAFE_CUT = re.compile(r"(?= [^\s᠎])")
# The split pattern of byte-level BPE, as published with the vocabulary.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary(name: str = "byte_bpe_50k.json") -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_level_ranks(parts: dict) -> tuple[dict[bytes, int], dict[str, int]] | None:
    """Byte ranks and special ids of a tokenizer file; None if it is no plain byte-level BPE."""
    before, model = parts.get("pre_tokenizer") or {}, parts["model"]
    added = parts.get("added_tokens", [])
    plain_text = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space") and not parts.get("normalizer")
    plain_model = model.get("type") == "BPE" and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix"))
    plain_added = not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in added)
    if not (plain_text and plain_model and plain_added):
        return None
    ids = model["vocab"]
    merged = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        return None
    # Vocabulary files write visible Latin-1 characters as themselves and the
    # other bytes as characters from 256 on.
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in added}
    return {bytes(byte_of[c] for c in token): i for token, i in ids.items() if token not in special}, special


class Encoder:
    """Encodes texts into arrays of token ids."""

    def __init__(self, path: str):
        self.in_parts = False
        if path.endswith(".model"):
            import sentencepiece

            self.encode: Callable = sentencepiece.SentencePieceProcessor(model_file=path).encode
            return
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        model = Tokenizer.from_file(path)
        self.encode = lambda texts: [e.ids for e in model.encode_batch_fast(texts, add_special_tokens=False)]
        with open(path, encoding="utf-8") as f:
            ranks = byte_level_ranks(json.load(f))
        if ranks:
            self.in_parts = True
            self.encode = self._fast(*ranks, self.encode)

    @staticmethod
    def _fast(ranks: dict[bytes, int], special: dict[str, int], otherwise: Callable) -> Callable:
        import tiktoken

        model = tiktoken.Encoding("file", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special)

        def encode(text: str) -> np.ndarray:
            try:
                return model.encode_to_numpy(text, allowed_special="all")
            except ValueError:
                # Its split pattern gives up on very long runs of white space.
                return otherwise([text])[0]

        return lambda texts: list(map(encode, texts))

    def _parts(self, text: str) -> list[str]:
        parts, start = [], 0
        while self.in_parts and len(text) - start > PART_CHARS:
            cut = SAFE_CUT.search(text, start + PART_CHARS)
            if not cut:
                break
            parts.append(text[start : cut.start()])
            start = cut.start()
        return [*parts, text[start:]]

    def _batch(self, texts: list[str]) -> Iterator[np.ndarray]:
        cut = list(map(self._parts, texts))
        ids = iter(self.encode([p for parts in cut for p in parts]))
        for parts in cut:
            yield np.concatenate([np.asarray(next(ids), dtype="<u4") for _ in parts])

    def __call__(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of every text, encoded in batches of even size."""
        batch: list[str] = []
        chars = 0
        for t in texts:
            batch.append(t or "")
            chars += len(batch[-1])
            if chars >= BATCH_CHARS:
                yield from self._batch(batch)
                batch, chars = [], 0
        if batch:
            yield from self._batch(batch)


def token_count(text: Column, path: str) -> Column:
    """The number of tokens of a text, without added special tokens."""

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(path)
        for texts in batches:
            yield pd.Series(list(map(len, encoder(texts.tolist()))), dtype="int64")

    return count(text)


def count_document_tokens(spark: SparkSession, folder: str, path: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit``."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    counted = docs.select("doc_id", size.alias("n_bytes"), token_count(F.col("text"), path or vocabulary()).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
