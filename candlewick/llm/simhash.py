"""Group near-duplicate documents using SimHash fingerprints and BK-tree search.

With a single tree over all fingerprints, each probe would be close to a linear scan. Instead, the
bits are split into `max_distance + 2` blocks, at least two of which are equal in any matching pair,
and there is one *bucket* per value of each pair of blocks (Manku et al., 2007). A bucket is split
into *shards* of bounded size, each with its own tree, and is probed only by its own members.

The shard trees are built on the executors and broadcast to the probe side. If their measured size
exceeds the broadcast threshold, a shuffle join is used instead. Each task emits a spanning forest
of the edges it finds rather than all matching pairs.
"""

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    length,
    lit,
    lpad,
    pmod,
    sequence,
    struct,
    unhex,
    xxhash64,
)
from xxhash import xxh64_intdigest

from candlewick.llm import tables
from candlewick.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    pack_sequences,
    ranges,
    unpack_sequences,
)
from candlewick.llm.bk_trees import Forest
from candlewick.llm.components import connected_components, merge_components
from candlewick.llm.tables import (
    materialize_to_scratch,
    salted_lookup_join,
    with_group_aggregates,
)
from candlewick.llm.tasks import Columns, batch_to_columns, map_batches, to_utf8_bytes
from candlewick.llm.words import Words

_SEED = 42
_NODE_DTYPE = np.dtype([("value", "<i8"), ("parent", "<i4"), ("distance", "u1")])
_TREE_ROW_BYTES = 64
_SHARD_SCHEMA = "bucket long, shard long, last_shard long"


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 20_000,
    broadcast_bytes: int = tables.BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and `component_id`.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's
    shingles, after ASCII lowercasing. Fingerprints match if their Hamming distance is at most
    `max_distance`, and `component_id` is the smallest id in the connected component. `shard_size`
    and `broadcast_bytes` affect only performance.

    Text with fewer than `shingle_words` words is a single shingle. Null or empty text has
    fingerprint 0 and is matched as usual. Text is never truncated, and tied bits are 0. Duplicate
    rows each get a result. Rows with null ids are grouped too, but `component_id` is null only if
    every id in the group is null. Other columns are ignored, and empty input returns no rows.
    """
    grouped = _assign_groups(
        documents, shingle_words, max_distance, shard_size, broadcast_bytes
    )
    component_id = col("first.doc_id").alias("component_id")
    return grouped.select("doc.doc_id", "fingerprint", component_id)


def keep_one_per_group(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 20_000,
    broadcast_bytes: int = tables.BROADCAST_BYTES,
) -> DataFrame:
    """Return the full row with the smallest id in each group from `near_duplicate_groups`.

    Null ids sort last. Ties are broken by text hash; if both id and hash are equal, an arbitrary
    one of the tied rows is kept.
    """
    grouped = _assign_groups(
        documents, shingle_words, max_distance, shard_size, broadcast_bytes
    )
    representatives = materialize_to_scratch(
        grouped.filter("doc = first").select("doc").distinct(), "group-firsts"
    )
    # Cast to the stored key's exact type so `dropDuplicates` can reuse the join's partitioning.
    join_key = tables.document_key().cast(representatives.schema["doc"].dataType)
    rows = documents.select(join_key.alias("doc"), struct("*").alias("row"))
    return (
        rows.join(representatives.hint("shuffle_hash"), "doc")
        .dropDuplicates(["doc"])
        .select("row.*")
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int, broadcast_bytes: int
) -> DataFrame:
    """Return edges that give the same connected components as all pairs within `max_distance`."""
    shards = materialize_to_scratch(
        _build_shards(fingerprints, max_distance, shard_size), "fingerprint-shards"
    )
    trees = materialize_to_scratch(
        map_batches(shards, _build_bk_trees, f"{_SHARD_SCHEMA}, tree binary"),
        "shard-trees",
    )
    n_bytes = trees.agg(F.sum(length("tree") + _TREE_ROW_BYTES)).first()[0] or 0
    # Edges are undirected, so each shard probes only itself and lower-numbered shards.
    probes = shards.withColumnRenamed("shard", "prober").drop("last_shard")
    probes = probes.withColumn("shard", explode(sequence(lit(0), "prober")))
    join_keys = ["bucket", "shard", "prober"]
    if n_bytes <= broadcast_bytes:
        joined = probes.repartition(*join_keys).join(
            broadcast(trees), ["bucket", "shard"]
        )
    else:
        replicated_trees = trees.withColumn(
            "prober", explode(sequence("shard", "last_shard"))
        )
        joined = probes.join(replicated_trees, join_keys)
    return map_batches(
        joined, partial(_search_bk_trees, max_distance), "node long, root long"
    )


def _assign_groups(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    shard_size: int,
    broadcast_bytes: int,
) -> DataFrame:
    """Return each row's `doc` key, `fingerprint`, and the smallest key in its group (`first`)."""
    if shingle_words < 1 or shard_size < 1 or not 0 <= max_distance <= 62:
        raise ValueError(
            "shingle_words and shard_size must be positive, and max_distance 0 to 62"
        )
    rows = documents.select(tables.document_key().alias("doc"), to_utf8_bytes("text"))
    schema = f"doc {rows.schema['doc'].dataType.simpleString()}, fingerprint long"
    fingerprints = materialize_to_scratch(
        map_batches(rows, partial(_compute_fingerprints, shingle_words), schema),
        "fingerprints",
    )
    edges = find_near_duplicate_edges(
        fingerprints.select("fingerprint"), max_distance, shard_size, broadcast_bytes
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_roots = salted_lookup_join(fingerprints, roots, "fingerprint", spread_by="doc")
    with_roots = materialize_to_scratch(
        with_roots.withColumn("root", coalesce("root", "fingerprint")), "groups"
    )
    return with_group_aggregates(
        with_roots, "root", F.min("doc").alias("first"), spread_by="doc"
    )


def _compute_fingerprints(shingle_words: int, batch: pa.RecordBatch) -> Columns:
    words = Words.of(text.lower() for text in batch["text"].to_pylist())
    nonempty_rows = np.flatnonzero(words.lengths)
    shingle_sizes = np.minimum(words.lengths[nonempty_rows], shingle_words)
    n_shingles = words.lengths[nonempty_rows] - shingle_sizes + 1
    shingles = words.phrases(
        ranges(words.offsets[nonempty_rows], n_shingles),
        np.repeat(shingle_sizes, n_shingles),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    fingerprints = np.zeros(batch.num_rows, np.uint64)
    shingle_offsets = lengths_to_offsets(n_shingles)[:-1]
    for bit in range(64):
        bit_counts = np.add.reduceat(hashes >> bit & 1, shingle_offsets)
        fingerprints[nonempty_rows[2 * bit_counts > n_shingles]] |= 1 << bit
    return {"doc": batch["doc"], "fingerprint": fingerprints.view(np.int64)}


def _build_shards(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Shard each bucket with two or more fingerprints and pack each shard's `members` big-endian."""
    n_blocks = max_distance + 2
    blocks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    masks = (
        np.array([a | b for a, b in combinations(blocks, 2)], np.uint64)
        .view(np.int64)
        .tolist()
    )
    fingerprint = col("fingerprint")
    buckets = [xxhash64(lit(mask), fingerprint.bitwiseAND(mask)) for mask in masks]
    members = fingerprints.distinct().withColumn("bucket", explode(array(*buckets)))
    with_bucket_sizes = with_group_aggregates(
        members,
        "bucket",
        count("*").alias("n"),
        spread_by="fingerprint",
        having=col("n") > 1,
    )
    n_shards = ceil(col("n") / shard_size)
    shard = pmod(xxhash64(fingerprint, "bucket"), n_shards).alias("shard")
    members_hex = array_join(collect_list(lpad(F.hex(fingerprint), 16, "0")), "")
    by_shard = with_bucket_sizes.groupBy(
        "bucket", shard, (n_shards - 1).alias("last_shard")
    )
    return by_shard.agg(unhex(members_hex).alias("members"))


def _unpack_members(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    sizes, values = unpack_sequences(batch["members"].to_pylist(), np.dtype(">i8"))
    return sizes, values.astype(np.int64)


def _build_bk_trees(batch: pa.RecordBatch) -> Columns:
    forest = Forest.grow(*_unpack_members(batch))
    nodes = np.rec.fromarrays(
        (forest.values, forest.parents, forest.distances), _NODE_DTYPE
    )
    return {**batch_to_columns(batch), "tree": pack_sequences(forest.sizes, nodes)}


def _search_bk_trees(max_distance: int, batch: pa.RecordBatch) -> Columns:
    n_probes, probes = _unpack_members(batch)
    sizes, nodes = unpack_sequences(batch["tree"].to_pylist(), _NODE_DTYPE)
    forest = Forest(sizes, nodes["value"].copy(), nodes["parent"], nodes["distance"])
    values, inverse = np.unique(
        np.concatenate((probes, forest.values)), return_inverse=True
    )
    roots = np.arange(len(values))
    for probe_indices, match_indices in forest.search(
        probes, parent_indices(n_probes), max_distance
    ):
        roots = merge_components(
            roots, inverse[probe_indices], inverse[len(probes) + match_indices]
        )
    is_non_root = roots != np.arange(len(values))
    return {"node": values[is_non_root], "root": values[roots[is_non_root]]}
