"""Row and feature sampling for random forests, matching MLlib's results for the same seed.

Rows are sampled with Spark's Java samplers, as the Python ones give different results for a seed.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit


def sample_rows(rows: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample approximately `fraction` of the rows without replacement."""
    if fraction >= 1:
        return rows
    spark = rows.sparkSession
    sampler_seed = next(_xorshift(np.array([seed]))).astype(np.int32).item()
    sampled = rows._jdf.javaRDD().sample(False, fraction, sampler_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled, rows._jdf.schema()), spark
    )


def bootstrap(ids: DataFrame, seed: int) -> RDD:
    """Sample the long column `id` with replacement, preserving its order and approximate size."""
    spark = ids.sparkSession
    java = spark._jvm.org.apache.spark
    encoders = java.sql.Encoders
    pairs = getattr(ids.select(lit(0), "id")._jdf, "as")(
        encoders.tuple(encoders.INT(), encoders.LONG())
    )
    pair_rdd = java.api.java.JavaPairRDD.fromJavaRDD(pairs.javaRDD())
    sampled = pair_rdd.sampleByKey(True, {0: 1.0}, seed + 1).values()
    return RDD(java.api.python.SerDeUtil.javaToPython(sampled), spark.sparkContext)


def tree_order(spark: SparkSession, trees: Iterable[int]) -> list[int]:
    """Return tree IDs in feature sampling order, which is the iteration order of a Scala map."""
    scala_map = spark._jvm.PythonUtils.toScalaMap(dict.fromkeys(sorted(trees), 0))
    return [int(tree) for tree in scala_map.keys().mkString(" ").split()]


class FeatureSubsetSampler:
    """Samples `ceil(sqrt(n_features))` candidate split features for each successive node."""

    def __init__(self, n_features: int, seed: int):
        self._n_features = n_features
        self._seeds = _random_longs(seed)

    def take(self, n_nodes: int) -> np.ndarray:
        """Reservoir-sample one row of feature indices for each of the next `n_nodes` nodes."""
        size = math.ceil(math.sqrt(self._n_features))
        rng = _xorshift(np.fromiter(self._seeds, np.uint64, n_nodes))
        reservoir = np.tile(np.arange(size), (n_nodes, 1))
        for feature in range(size, self._n_features):
            uniform = (next(rng) % 2**26 * 2**27 + next(rng) % 2**27) / 2**53
            slot = (uniform * (feature + 1)).astype(np.intp)
            reservoir[slot < size, slot[slot < size]] = feature
        return reservoir


def _random_longs(seed: int) -> Iterator[int]:
    """Yield the sequence specified for `java.util.Random.nextLong`, as unsigned integers."""
    multiplier = 0x5DEECE66D
    low = seed ^ multiplier
    while True:
        high = (low * multiplier + 11) % 2**48
        low = (high * multiplier + 11) % 2**48
        yield (((high >> 16) - (low >> 47) << 32) + (low >> 16)) % 2**64


def _xorshift(seeds: np.ndarray) -> Iterator[np.ndarray]:
    """Yield random 64-bit words, one stream per seed."""
    words = seeds.astype(">u8").view("<u4").reshape(-1, 2).T.astype(np.uint32)
    low = _murmur3(words, np.uint32(0x3C074A61))
    state = _murmur3(words, low).astype(np.uint64) << 32 | low
    while True:
        state = state ^ state << 21
        state ^= state >> 35
        state ^= state << 4
        yield state


def _murmur3(words: np.ndarray, state: np.ndarray) -> np.ndarray:
    for word in words * 0xCC9E2D51:
        state = state ^ (word << 15 | word >> 17) * 0x1B873593
        state = (state << 13 | state >> 19) * 5 + 0xE6546B64
    state ^= 4 * len(words)
    state = (state ^ state >> 16) * 0x85EBCA6B
    state = (state ^ state >> 13) * 0xC2B2AE35
    return state ^ state >> 16
