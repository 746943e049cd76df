"""Byte-level BPE implemented as DuckDB queries, run by each task on its own partition."""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from itertools import chain, count, islice

import duckdb
import numpy as np
import pyarrow as pa
import regex

from candlewick.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    pack_sequences,
    ranges,
    unpack_sequences,
)
from candlewick.llm.bpe_split import split_words

TOKEN_ID = np.dtype("<u4")

# List every split of a token into two tokens. A merge's rank is the id of the resulting token.
# Token pairs and (rank, position) pairs are each packed from two 32-bit values into a 64-bit key.
CREATE_MERGES_SQL = """
CREATE TABLE merges AS
SELECT l.id * 4294967296 + r.id AS pair, cuts.id * 4294967296 AS shifted_rank
FROM (SELECT id, hex, unnest(range(2, length(hex), 2)) AS cut FROM vocabulary) cuts
JOIN vocabulary l ON l.hex = substr(cuts.hex, 1, cut)
JOIN vocabulary r ON r.hex = substr(cuts.hex, cut + 1)
"""

# Each row stores the next token's id to avoid a window function. Each iteration drops the selected
# pair's left row, puts the merged token in its right row, and updates the preceding `next_id`.
APPLY_MERGES_SQL = """
WITH RECURSIVE tokens(word, pos, id, next_id, settled) AS (
    SELECT sequence, pos, id, next_id, false FROM word_bytes
    UNION ALL
    SELECT t.word,
           t.pos - coalesce(t.pos > best.pos, false)::INTEGER,
           CASE WHEN t.pos = best.pos + 1 THEN best.rank ELSE t.id END,
           CASE WHEN t.pos = best.pos - 1 THEN best.rank ELSE t.next_id END,
           best.word IS NULL
    FROM tokens t
    LEFT JOIN (
        SELECT word, (choice >> 32)::INTEGER AS rank, (choice & 4294967295)::INTEGER AS pos
        FROM (
            SELECT word, min(shifted_rank + pos) AS choice
            FROM tokens JOIN merges ON id * 4294967296 + next_id = pair
            WHERE NOT settled
            GROUP BY word
        )
    ) best ON best.word = t.word
    WHERE NOT t.settled AND t.pos IS DISTINCT FROM best.pos
)
SELECT word, id FROM tokens WHERE settled ORDER BY word, pos
"""

DECODE_TOKENS_SQL = """
SELECT sequence, unhex(string_agg(hex, '' ORDER BY pos)), count(*)
FROM token_ids JOIN vocabulary USING (id)
GROUP BY sequence
"""

_DUCKDB_CONFIG = {
    "threads": 1,
    "temp_directory": "",
    "ordered_aggregate_threshold": 8192,  # sorts of this size fit in the CPU cache
    # Joins list their small side last, as cardinality estimates for recursive CTEs are unreliable.
    "disabled_optimizers": "join_order,build_side_probe_side",
}
_ROWS_PER_QUERY = 1 << 18
_REMEMBERED_TOKENS = 2 << 20
_CHUNK_BYTES = 64
_SEAM_TOKENS = 3


class BpeCodec:
    """A codec for one vocabulary, using in-process DuckDB and a bounded cache of encoded words."""

    def __init__(self, ranks: Mapping[bytes, int], split_pattern: str):
        self._ranks = ranks
        self._pattern = regex.compile(split_pattern)
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._word_numbers: dict[str, int] = defaultdict(count().__next__)
        self._word_sizes = np.zeros(0, np.int32)
        self._word_ids = np.zeros(0, TOKEN_ID)
        self._database = duckdb.connect(config=_DUCKDB_CONFIG)
        ids = pa.array(ranks.values(), pa.int32())
        hex_tokens = [token.hex() for token in ranks]
        self._database.from_arrow(pa.table({"id": ids, "hex": hex_tokens})).create(
            "vocabulary"
        )
        self._database.execute(CREATE_MERGES_SQL)

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Encode each text as packed token ids. Merges are only computed for uncached words."""
        while len(self._word_ids) > _REMEMBERED_TOKENS:
            self._forget_later_words()
        get_index = self._word_numbers.__getitem__
        word_lists = (split_words(self._pattern, text) for text in texts)
        word_indices = [
            np.fromiter(map(get_index, words), np.int32, len(words))
            for words in word_lists
        ]
        new_words = islice(self._word_numbers, len(self._word_sizes), None)
        self._learn_words(list(map(str.encode, new_words)))
        starts = lengths_to_offsets(self._word_sizes)
        sizes = self._word_sizes
        return [
            self._word_ids[ranges(starts[idx], sizes[idx])].tobytes()
            for idx in word_indices
        ]

    def decode(self, sequences: Sequence[bytes]) -> list[bytes]:
        """Decode each sequence of packed token ids to bytes."""
        lengths, ids = unpack_sequences(sequences, TOKEN_ID)
        token_table = _build_token_table(lengths, id=ids)
        chunks: list[list[bytes]] = [[] for _ in sequences]
        n_decoded = 0
        for start in range(0, len(ids), _ROWS_PER_QUERY):
            self._database.register(
                "token_ids", token_table.slice(start, _ROWS_PER_QUERY)
            )
            for seq_index, chunk, n_ids in self._database.execute(
                DECODE_TOKENS_SQL
            ).fetchall():
                chunks[seq_index].append(chunk)
                n_decoded += n_ids
        if n_decoded < len(ids):
            raise ValueError(
                f"{len(ids) - n_decoded} token ids are not in the vocabulary"
            )
        return list(map(b"".join, chunks))

    def _forget_later_words(self) -> None:
        """Evict the newer half of the cache, since common words tend to be seen first."""
        n_retained = len(self._word_sizes) // 2
        retained_entries = islice(self._word_numbers.items(), n_retained)
        self._word_numbers = defaultdict(count(n_retained).__next__, retained_entries)
        self._word_sizes = self._word_sizes[:n_retained]
        self._word_ids = self._word_ids[: self._word_sizes.sum()]

    def _learn_words(self, words: Sequence[bytes]) -> None:
        merged = self._merge([word for word in words if len(word) <= _CHUNK_BYTES])
        merged |= self._merge_long([word for word in words if len(word) > _CHUNK_BYTES])
        # A word in the vocabulary is encoded as one token, even if merging would not produce it.
        merged |= {
            word: _pack_token_ids([self._ranks[word]])
            for word in merged.keys() & self._ranks.keys()
        }
        sizes, ids = unpack_sequences([merged[word] for word in words], TOKEN_ID)
        self._word_sizes = np.concatenate((self._word_sizes, sizes), dtype=np.int32)
        self._word_ids = np.concatenate((self._word_ids, ids))

    def _merge(self, words: Collection[bytes]) -> dict[bytes, bytes]:
        """Apply BPE merges until none remain, and return each word's packed token ids."""
        words = list(words)
        lengths, word_bytes = unpack_sequences(words, np.dtype(np.uint8))
        if not words:
            return {}
        if lengths.sum() > _ROWS_PER_QUERY and len(words) > 1:
            return self._merge(words[::2]) | self._merge(words[1::2])
        ids = self._byte_ids[word_bytes]
        next_ids = np.roll(ids, -1)
        next_ids[lengths_to_offsets(lengths)[1:] - 1] = -1
        self._database.register(
            "word_bytes", _build_token_table(lengths, id=ids, next_id=next_ids)
        )
        tokens = self._database.execute(APPLY_MERGES_SQL).fetchnumpy()
        return dict(
            zip(
                words,
                pack_sequences(
                    np.bincount(tokens["word"]), tokens["id"].astype(TOKEN_ID)
                ),
            )
        )

    def _merge_long(self, words: Collection[bytes]) -> dict[bytes, bytes]:
        """Compute the same result as `_merge` in linear rather than quadratic time.

        Each word is merged in chunks, each prefixed with the preceding few tokens. If the first
        overlapping token is unchanged, no merge would have crossed it in the full word either.
        Otherwise the chunk is retried with a larger overlap. Likely segments are precomputed.
        """
        chunks_by_word = {
            word: [
                word[i : i + _CHUNK_BYTES] for i in range(0, len(word), _CHUNK_BYTES)
            ]
            for word in words
        }
        merge_cache = self._merge(set(chain(*chunks_by_word.values())))
        overlapping_segments = {
            self._spell(_unpack_token_ids(merge_cache[prev_chunk])[-_SEAM_TOKENS:])
            + chunk
            for chunks in chunks_by_word.values()
            for prev_chunk, chunk in zip(chunks, chunks[1:])
        }
        merge_cache |= self._merge(overlapping_segments)
        return {
            word: self._stitch(chunks, merge_cache)
            for word, chunks in chunks_by_word.items()
        }

    def _stitch(
        self, chunks: Sequence[bytes], merge_cache: dict[bytes, bytes]
    ) -> bytes:
        ids: list[int] = []
        for chunk in chunks:
            overlap = _SEAM_TOKENS
            while True:
                segment = self._spell(ids[-overlap:]) + chunk
                if segment not in merge_cache:
                    merge_cache |= self._merge([segment])
                segment_ids = _unpack_token_ids(merge_cache[segment])
                if overlap >= len(ids) or segment_ids[0] == ids[-overlap]:
                    break
                overlap *= 2
            ids[-overlap:] = segment_ids
        return _pack_token_ids(ids)

    def _spell(self, ids: Sequence[int]) -> bytes:
        return b"".join(map(self._tokens.__getitem__, ids))


def _build_token_table(lengths: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Build a table with one row per token, including its `sequence` index and `pos` within it."""
    columns = {
        "sequence": parent_indices(lengths),
        "pos": ranges(0, lengths),
        **columns,
    }
    return pa.table({name: values.astype(np.int32) for name, values in columns.items()})


def _pack_token_ids(ids: Sequence[int] | np.ndarray) -> bytes:
    return np.asarray(ids).astype(TOKEN_ID).tobytes()


def _unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, TOKEN_ID).tolist()
