"""Score documents with a hidden Markov language model trained on the corpus itself.

The vocabulary grows with the corpus, so it is kept in a distributed table. The states emit a
bounded set of *symbols*: each common word has its own symbol, and rarer words are bucketed by the
log2 of their count. A word's probability is its symbol's probability times the word's add-one
smoothed probability within that symbol. Out-of-vocabulary words map to one extra entry in the
lowest-frequency bucket.

Baum-Welch runs over every training token. Each partition accumulates its expected counts, Spark
sums them, and only that fixed-size table is collected to the driver. Scoring runs the scaled
forward algorithm over each full text, which gives its exact probability under the model.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, length, lit

from candlewick.llm.arrays import (
    lengths_to_offsets,
    pack_sequences,
    ranges,
    unpack_sequences,
)
from candlewick.llm.blocks import Block, Blocks
from candlewick.llm.hmm import Hmm
from candlewick.llm.tables import doc_id, materialize_to_scratch
from candlewick.llm.tasks import (
    Columns,
    batch_to_columns,
    map_batches,
    map_partitions,
    column_to_numpy,
    to_utf8_bytes,
)

_SYMBOL_DTYPE = np.dtype("<u2")
_COUNT_BANDS = 64  # symbols 0 to 63 are log2 count buckets; common-word symbols follow
_BLOCK_BYTES = 4 << 20
_SCORING_BYTES = 8 << 20

_COUNTS_SCHEMA = "n_tokens long, n_known long, train_tokens long"
_BASE_SCHEMA = f"doc_id long, held_out boolean, {_COUNTS_SCHEMA}, base_score double"
_ENCODED_SCHEMA = f"{_BASE_SCHEMA}, share_score double, symbols binary"


@dataclass(frozen=True)
class HmmSettings:
    """Hyperparameters for model size and training.

    Training restarts the chain every `segment_tokens` tokens so that it can be vectorized across
    many segments. Every token is still counted, and scoring never splits a sequence.
    """

    n_states: int = 8
    common_words: int = 16_000
    iterations: int = 5
    segment_tokens: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.common_words <= np.iinfo(_SYMBOL_DTYPE).max - _COUNT_BANDS:
            raise ValueError("common_words must fit a 16-bit symbol")


def score_documents(
    documents: DataFrame, held_out: Column, settings: HmmSettings = HmmSettings()
) -> DataFrame:
    """Train on the rows that are not `held_out`, then compute every row's log10 probability.

    Each text is tokenized into words with A-Z lowercased, followed by an end token. Returns
    `doc_id`, `held_out`, `n_tokens`, `n_known` (seen in training), `train_tokens`, the `base_score`
    under an add-one smoothed unigram model, the HMM's `score`, and its per-token `perplexity`.

    A null or empty text contains only the end token, and long texts are never truncated. A null
    `held_out` is treated as false. Ids pass through and may be null; duplicate rows are each
    counted and get the same score. With no training rows, every token maps to the unknown token and
    scores are 0. Other columns are ignored, and empty input returns no rows.
    """
    held_out = coalesce(held_out, lit(False)).alias("held_out")
    blocks = Blocks.of(
        documents.select(doc_id(), held_out, to_utf8_bytes("text")), _BLOCK_BYTES
    )
    known = _with_symbols(_build_vocabulary(blocks), settings.common_words)
    masses, train_tokens = _compute_symbol_masses(known.filter("is_first"))
    known = known.select("block", "code", "count", "symbol")
    encode = partial(_encode_block, masses, train_tokens)
    encoded = materialize_to_scratch(
        blocks.map_with(known, encode, _ENCODED_SCHEMA), "symbols"
    )
    hmm = train(encoded.filter(~col("held_out")).select("symbols"), masses, settings)
    scored = map_batches(
        encoded,
        partial(_score_batch, hmm),
        f"{_BASE_SCHEMA}, score double",
        _SCORING_BYTES,
    )
    return scored.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def train(sequences: DataFrame, frequencies: np.ndarray, settings: HmmSettings) -> Hmm:
    """Run Baum-Welch on a column of packed `symbols`, with one Spark job per iteration."""
    state_cols = [f"state_{state}" for state in range(settings.n_states)]
    schema = ", ".join(["event long", *(f"{name} double" for name in state_cols)])

    def compute_expected_counts(
        hmm: Hmm, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        counts = np.zeros((len(state_cols), 1))
        for symbols, lengths in map(_unpack_symbols, batches):
            segment_lengths = _segment_lengths(lengths, settings.segment_tokens)
            counts = counts + hmm.expected_counts(symbols, segment_lengths)
        events = np.flatnonzero(counts.any(axis=0))
        yield {"event": events, **dict(zip(state_cols, counts[:, events]))}

    hmm = Hmm.initial(frequencies, settings.n_states, settings.seed)
    for _ in range(settings.iterations):
        partial_counts = map_partitions(
            sequences, partial(compute_expected_counts, hmm), schema
        )
        totals = (
            partial_counts.groupBy("event")
            .agg(*(F.sum(name).alias(name) for name in state_cols))
            .toArrow()
        )
        counts = np.zeros((len(state_cols), 1 + len(state_cols) + len(frequencies)))
        counts[:, column_to_numpy(totals, "event")] = [
            column_to_numpy(totals, name) for name in state_cols
        ]
        hmm = Hmm.from_counts(counts, frequencies)
    return hmm


def split_tokens(texts: pa.Array) -> pa.ListArray:
    """Split each binary text into words with A-Z lowercased, plus an empty-string end token."""
    # Arrow emits an empty token for whitespace at either end, so trim the start and pad the end.
    padded = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ").view(
        pa.string()
    )
    tokens = pc.ascii_split_whitespace(
        pc.ascii_lower(pc.ascii_ltrim_whitespace(padded))
    )
    return tokens.view(pa.list_(pa.binary()))


def _tokens(block: Block) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode a block's tokens and return the dictionary, indices and text lengths."""
    token_lists = split_tokens(block.rows["text"])
    encoded = token_lists.flatten().dictionary_encode()
    lengths = token_lists.value_lengths().to_numpy().astype(np.int64)
    return encoded.dictionary, encoded.indices.to_numpy(), lengths


def _count_block_words(block: Block) -> Columns:
    words, codes, lengths = _tokens(block)
    is_training = np.repeat(~column_to_numpy(block.rows, "held_out"), lengths)
    return {
        **block.label(len(words)),
        "code": np.arange(len(words), dtype=np.int32),
        "word": words,
        "n": np.bincount(codes[is_training], minlength=len(words)),
    }


def _build_vocabulary(blocks: Blocks) -> DataFrame:
    """Return each training word's dictionary `code` per `block`, with its corpus-wide `count`.

    Filtering on `is_first` gives one row per vocabulary word. Skew is limited because even the most
    frequent word contributes only one of the many thousands of rows that each block emits.
    """
    word_window = Window.partitionBy("word")
    word_counts = blocks.map(
        _count_block_words, "block long, code int, word binary, n long"
    ).select(
        "block",
        "code",
        "word",
        F.sum("n").over(word_window).alias("count"),
        (col("block") == F.min("block").over(word_window)).alias("is_first"),
    )
    known = word_counts.filter(col("count") > 0).withColumn("hash", F.hash("word"))
    return materialize_to_scratch(known.drop("word"), "known-words")


def _get_frequency_cutoff(vocabulary: DataFrame, n_words: int) -> int:
    """Return the count of the most frequent word outside the top `n_words`, or 0 if there is none.

    There are few distinct counts, so collecting them is cheap.
    """
    count_histogram = (
        vocabulary.groupBy("count").agg(F.count("*")).orderBy(desc("count"))
    )
    for count, n_tied in count_histogram.limit(n_words + 1).collect():
        n_words -= n_tied
        if n_words < 0:
            return count
    return 0


def _with_symbols(known: DataFrame, common_words: int) -> DataFrame:
    """Add each word's `symbol`. A word whose hash collides with a common word shares its symbol."""
    vocabulary = known.filter("is_first")
    top_words = vocabulary.filter(
        col("count") > _get_frequency_cutoff(vocabulary, common_words)
    )
    hashes = np.unique(column_to_numpy(top_words.select("hash").toArrow(), "hash"))
    symbol_lookup = pa.table(
        {"hash": hashes, "own": _COUNT_BANDS + np.arange(len(hashes))}
    )
    symbol = coalesce("own", length(F.bin("count")) - 1).cast("int")
    joined = known.join(
        broadcast(known.sparkSession.createDataFrame(symbol_lookup)), "hash", "left"
    )
    return joined.withColumn("symbol", symbol)


def _compute_symbol_masses(vocabulary: DataFrame) -> tuple[np.ndarray, int]:
    """Return the sum of add-one smoothed word counts per symbol, and the training token count."""
    totals = vocabulary.groupBy("symbol").agg(F.sum("count"), F.count("*")).collect()
    masses = np.zeros(1 + max((symbol for symbol, _, _ in totals), default=0))
    masses[0] = 1  # pseudocount for the unknown token
    for symbol, n_tokens, n_words in totals:
        masses[symbol] += n_tokens + n_words
    return masses, sum(n_tokens for _, n_tokens, _ in totals)


def _encode_block(
    masses: np.ndarray, train_tokens: int, block: Block, known: pa.Table
) -> Columns:
    """Encode each text as symbols and compute the score terms that are independent of HMM state."""
    words, codes, lengths = _tokens(block)
    counts = np.zeros(len(words), np.int64)
    symbols = np.zeros(len(words), _SYMBOL_DTYPE)
    counts[column_to_numpy(known, "code")] = column_to_numpy(known, "count")
    symbols[column_to_numpy(known, "code")] = column_to_numpy(known, "symbol")

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_values[codes], lengths_to_offsets(lengths)[:-1])

    return {
        "doc_id": block.rows["doc_id"],
        "held_out": block.rows["held_out"],
        "n_tokens": lengths,
        "n_known": sum_per_text(np.sign(counts)),
        "train_tokens": np.full(len(lengths), train_tokens),
        "base_score": sum_per_text(np.log10((counts + 1) / masses.sum())),
        "share_score": sum_per_text(np.log10((counts + 1) / masses[symbols])),
        "symbols": pack_sequences(lengths, symbols[codes]),
    }


def _unpack_symbols(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    lengths, symbols = unpack_sequences(batch["symbols"].to_pylist(), _SYMBOL_DTYPE)
    return symbols, lengths


def _segment_lengths(lengths: np.ndarray, max_length: int) -> np.ndarray:
    """Return the segment lengths after splitting each sequence every `max_length` symbols."""
    n_segments = -(-lengths // max_length)
    return np.minimum(
        np.repeat(lengths, n_segments) - max_length * ranges(0, n_segments), max_length
    )


def _score_batch(hmm: Hmm, batch: pa.RecordBatch) -> Columns:
    score = column_to_numpy(batch, "share_score") + hmm.log10_likelihoods(
        *_unpack_symbols(batch)
    )
    return {**batch_to_columns(batch), "score": score}
