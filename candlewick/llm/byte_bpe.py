"""Corpus encoding and decoding with a byte-level BPE vocabulary.

Each partition is processed independently, with no shuffle (see `bpe_codec`). Token ids are
packed as little-endian unsigned 32-bit integers, the format that training jobs memory-map.
"""

import base64
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import cached_property
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from candlewick.llm.bpe_codec import TOKEN_ID, BpeCodec
from candlewick.llm.tables import doc_id
from candlewick.llm.tasks import Columns, map_batches, to_utf8_bytes

# The pre-tokenization pattern used by GPT-2 and related models.
SPLIT_PATTERN = (
    r" ?\p{L}+|'(?:s|t|re|ve|m|ll|d)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_ENCODED_SCHEMA = "doc_id long, n_tokens long, ids binary"
_BATCH_BYTES = 3 << 20


@dataclass(frozen=True)
class Tokenizer:
    """A mapping of token bytes to ranks (token ids), and a split regex without capturing groups."""

    ranks: Mapping[bytes, int]
    split_pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def from_rank_file(
        cls, path: str | Path, split_pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load a `.tiktoken` file, which has one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, split_pattern
        )

    @cached_property
    def codec(self) -> BpeCodec:
        """Return the per-process codec. Consecutive tasks on a worker share its word cache."""
        return BpeCodec(self.ranks, self.split_pattern)


def encode(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize each document, returning its `doc_id`, `n_tokens` and packed `ids`.

    Special tokens are not recognized. Null or empty text yields no tokens, texts and words are
    never truncated, and invalid UTF-8 is replaced with U+FFFD. Among pairs of equal rank, the
    leftmost merges first. `doc_id` is passed through and may be null or duplicated. Other columns
    are ignored, and empty input yields an empty DataFrame.
    """
    return _map_with_codec(
        documents.select(doc_id(), to_utf8_bytes("text")),
        tokenizer,
        _encode_batch,
        _ENCODED_SCHEMA,
    )


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's `ids`, returning its `doc_id` and the `decoded` bytes.

    Null `ids` are treated as empty. An out-of-vocabulary token id raises an error.
    """

    def decode_batch(codec: BpeCodec, batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "decoded": codec.decode(batch["ids"].to_pylist()),
        }

    df = encoded.select(doc_id(), coalesce("ids", lit(b"")).alias("ids"))
    return _map_with_codec(df, tokenizer, decode_batch, "doc_id long, decoded binary")


def round_trip(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Compute the `encode` and `decode` columns in one task, to verify encoding is lossless."""

    def round_trip_batch(codec: BpeCodec, batch: pa.RecordBatch) -> Columns:
        encoded = _encode_batch(codec, batch)
        return {**encoded, "decoded": codec.decode(encoded["ids"])}

    df = documents.select(doc_id(), to_utf8_bytes("text"))
    return _map_with_codec(
        df, tokenizer, round_trip_batch, f"{_ENCODED_SCHEMA}, decoded binary"
    )


def _encode_batch(codec: BpeCodec, batch: pa.RecordBatch) -> Columns:
    ids = codec.encode(
        [text.decode(errors="replace") for text in batch["text"].to_pylist()]
    )
    n_tokens = [len(packed) // TOKEN_ID.itemsize for packed in ids]
    return {"doc_id": batch["doc_id"], "n_tokens": n_tokens, "ids": ids}


def _map_with_codec(
    df: DataFrame,
    tokenizer: Tokenizer,
    func: Callable[[BpeCodec, pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(
        replace(tokenizer)
    )  # copy to exclude the cached codec
    return map_batches(
        df, lambda batch: func(tokenizer_bc.value.codec, batch), schema, _BATCH_BYTES
    )
