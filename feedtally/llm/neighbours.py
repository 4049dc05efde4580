"""Nearest-neighbour search by inner product, using one vantage-point tree per shard.

Input rows have an integer `vec_id` and an `embedding`. Rows are sharded by a seeded hash so that
duplicate vectors do not cause skew. Each pair of query block and shard is searched in a separate
task, and the top results are merged across shards.

Rows are excluded if the ID is null, or the vector is null, empty, zero, or has a null or
non-finite component. Vectors of different dimensions are never compared. Other columns are ignored.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from feedtally.llm.vantage_tree import TreeSearch, VantageTree, build_tree
from feedtally.session import parallelism, repartition_for_parallelism
from feedtally.storage.scratch import materialize, materialize_measuring

_INDEX_SCHEMA = "vec_id bigint, vector array<double>, width int, shard int, place int, radius double"
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"
_QUERY_BATCH_SIZE = 2048
_MIN_SHARD_SIZE = 1024


def build_index(
    vectors: DataFrame, shard_size: int = 16_384, leaf_size: int = 64, seed: int = 0
) -> DataFrame:
    """Build an index of valid vectors with their `shard`, tree position (`place`) and `radius`.

    The index is a plain table that can be persisted. Each shard has about `shard_size` rows, or
    fewer if needed to use the available cores.
    """
    valid_df = _filter_valid_vectors(vectors)
    row_count = vectors.count()
    min_shards = min(parallelism(vectors.sparkSession), row_count // _MIN_SHARD_SIZE)
    num_shards = max(ceil(row_count / shard_size), min_shards, 1)
    shard_id = pmod(F.hash(lit(seed), "vec_id", "vector"), num_shards)

    def build_shard_index(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        order, radii = build_tree(_to_matrix(shard), leaf_size, seed)
        positions = pa.array(np.arange(len(order), dtype=np.int32))
        ordered = shard.take(order).append_column("place", positions)
        return ordered.append_column("radius", pa.array(radii))

    sharded_df = repartition_for_parallelism(
        valid_df.withColumn("shard", shard_id), "width", "shard"
    )
    return materialize(
        sharded_df.groupBy("width", "shard").applyInArrow(
            build_shard_index, _INDEX_SCHEMA
        )
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    relaxation: float = 1.0,
    block_size: int = 65_536,
) -> DataFrame:
    """Return up to `k` nearest neighbours per query as (query_id, rank, vec_id, score).

    `score` is the double-precision inner product. `rank` starts at 1, with ties broken by lowest
    ID. Rows with the query's own ID are excluded. Duplicate index rows are matched separately.
    Queries are deduplicated by ID, keeping the lexicographically greatest vector.

    The search is exact when `relaxation` is 1. Larger values prune more and may miss neighbours;
    use `compute_recall` against the exact result to measure the effect.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and relaxation must be at least 1")
    unique_queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    query_df, metrics = materialize_measuring(unique_queries, queries=F.count("*"))
    num_blocks = max(ceil(metrics["queries"] / block_size), 1)
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(shard) and len(query_block):
            shard = shard.sort_by("place")
            query_block = query_block.sort_by("vec_id")
            ids = shard["vec_id"].to_numpy()
            radii = shard["radius"].to_numpy()
            tree = VantageTree(ids, _to_matrix(shard), radii)
            for start in range(0, len(query_block), _QUERY_BATCH_SIZE):
                batch = query_block.slice(start, _QUERY_BATCH_SIZE)
                tree_search = TreeSearch(
                    tree, batch["vec_id"].to_numpy(), _to_matrix(batch), k, relaxation
                )
                results.append(tree_search.run())
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )

    group_keys = "width", "shard", "block"
    partition_cols = {
        "width": size("vector"),
        "block": pmod(F.hash("vec_id"), num_blocks),
    }
    replicated_index = repartition_for_parallelism(
        index.withColumn("block", _explode_range(num_blocks)), *group_keys
    )
    replicated_queries = repartition_for_parallelism(
        query_df.withColumns(partition_cols).withColumn(
            "shard", _explode_range(num_shards)
        ),
        *group_keys,
    )
    candidates = (
        replicated_index.groupBy(*group_keys)
        .cogroup(replicated_queries.groupBy(*group_keys))
        .applyInArrow(search_shard, _RESULT_SCHEMA)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def compute_recall(retrieved_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours retrieved, or 1 if `exact_df` is empty."""
    join_keys = ["query_id", "vec_id"]
    hits = retrieved_df.select(*join_keys, lit(1.0).alias("hit")).distinct()
    recall_df = (
        exact_df.select(*join_keys)
        .join(hits, join_keys, "left")
        .agg(avg(coalesce("hit", lit(0.0))))
    )
    return recall_df.fillna(1.0).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    typed_df = vectors.select(col("vec_id").cast("bigint"), vector.alias("vector"))
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )
    return typed_df.filter(is_valid).withColumn("width", size("vector"))


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _to_matrix(table: pa.Table) -> np.ndarray:
    """Convert the `vector` column to a column-major matrix with one row per vector."""
    return np.asfortranarray(
        pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), -1)
    )
