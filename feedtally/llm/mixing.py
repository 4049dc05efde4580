"""Weighted source mixing with hierarchical token budgets.

Documents are grouped into a tree, such as domain, language, source. Each node splits its budget
among its children by weight. A child's shortfall is redistributed to its siblings first, and to
other branches only once those siblings are exhausted. Each leaf then samples its documents in
seeded epochs until its quota is met.
"""

from collections.abc import Mapping
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    desc,
    explode,
    floor,
    forall,
    greatest,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from feedtally.operators.joins import join_skewed_lookup
from feedtally.storage.scratch import materialize, materialize_measuring

# Hash prefix lengths used to narrow each quota cutoff to one bucket before sorting its rows.
_STRETCH_BITS = (6, 12, 18)


def lookup_weight(
    column: str, weights: Mapping[str, float], default: float = 0.0
) -> Column:
    """Map column values to their weights, using `default` for null or unmapped values."""
    literals = (
        lit(item) for name, weight in weights.items() for item in (name, float(weight))
    )
    weight_map = create_map(*literals).cast("map<string, double>")
    return coalesce(
        try_element_at(weight_map, col(column).cast("string")), lit(default)
    )


def mix_sources(
    docs: DataFrame,
    level_weights: Mapping[str, Column],
    tokens: Column,
    budget: int | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Sample documents to a token budget, returning one row per document and zero-based `epoch`.

    `level_weights` maps each hierarchy column, top level first, to a node's weight relative to its
    siblings; weights may also depend on higher levels. `tokens` is a document's token count. The
    budget is `budget` tokens if set, otherwise `budget_share` of all tokens. Each document is
    sampled at most `max_epochs` times; if that cannot fill the budget, all available rows are used.

    Adds `tokens` and `tokens_taken`, which differ only for the last document of a leaf. That
    document is not truncated, but `tokens_taken` sums to the budget exactly.

    Null is a valid value at any level. Nodes without a positive, finite weight and documents
    without tokens are excluded. Duplicate rows count as separate documents. Rows with the same ID
    (including null) and token count are sampled consecutively in input order.
    """
    if not level_weights or max_epochs < 1 or min(budget or 0, budget_share) < 0:
        raise ValueError(
            "a mix needs a level, an epoch and a budget that is not negative"
        )
    aliases = [f"column_{i}" for i in range(len(docs.columns))]
    sampling_cols = {
        "path": array(*(col(level).cast("string") for level in level_weights)),
        "weights": array(*(weight.cast("double") for weight in level_weights.values())),
        "tokens": tokens.cast("bigint"),
        "doc_id": col("doc_id"),
        "row": monotonically_increasing_id(),
    }
    staged_df, metrics = materialize_measuring(
        docs.select(*sampling_cols.values(), "*").toDF(*sampling_cols, *aliases),
        tokens=F.sum(greatest("tokens", lit(0))),
    )
    if budget is None:
        budget = round(budget_share * (metrics["tokens"] or 0))

    rows = staged_df.filter("tokens > 0")
    leaves = rows.groupBy("path").agg(
        array(
            *(F.max(col("weights")[level]) for level in range(len(level_weights)))
        ).alias("weights"),
        F.sum("tokens").alias("supply"),
    )
    leaves = materialize(leaves.withColumn("capacity", col("supply") * max_epochs))
    quotas = allocate_quotas(leaves, len(level_weights), budget).join(leaves, "path")
    epoch_plan = quotas.selectExpr(
        "path", "quota div supply AS epochs", "quota % supply AS rest"
    )
    sampled_df = _expand_epochs(rows, materialize(epoch_plan), seed)

    added_cols = ["epoch", "tokens", "tokens_taken"]
    passthrough_cols = {
        alias: name
        for alias, name in zip(aliases, docs.columns)
        if name.lower() not in added_cols
    }
    return sampled_df.select(*passthrough_cols, *added_cols).toDF(
        *passthrough_cols.values(), *added_cols
    )


def allocate_quotas(leaves: DataFrame, depth: int, budget: int) -> DataFrame:
    """Compute each leaf's `quota` from its `path`, per-level `weights` and `capacity`.

    Capacities are aggregated bottom-up, and budgets are allocated top-down within those limits.
    A shortfall is redistributed to an ancestor's siblings only once all its leaves are exhausted.
    """
    valid_leaves = leaves.filter(
        forall("weights", lambda weight: (weight > 0) & (weight < inf))
    )
    quotas = None
    for level in range(depth):
        nodes = valid_leaves.groupBy(F.slice("path", 1, level + 1).alias("path")).agg(
            F.max(col("weights")[level]).alias("weight"),
            F.sum("capacity").alias("capacity"),
        )
        nodes = nodes.withColumn("parent", F.slice("path", 1, level))
        if quotas is None:
            quotas = _distribute_budget(nodes.withColumn("budget", lit(budget)))
        else:
            quotas = _distribute_budget(
                nodes.join(quotas.toDF("parent", "budget"), "parent")
            )
    return quotas


def _distribute_budget(children: DataFrame) -> DataFrame:
    """Allocate each parent's `budget` by water-filling, rounding to preserve the total.

    With children sorted by capacity / weight, the remaining budget per unit of weight rises across
    saturated children and falls afterwards. Its maximum is the rate for all unsaturated children.
    """
    sibling_window = Window.partitionBy("parent").orderBy(
        col("capacity") / col("weight"), "path"
    )
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    running_window = sibling_window.rowsBetween(start, 0)
    full_window = sibling_window.rowsBetween(start, end)
    reverse_window = sibling_window.orderBy(
        desc(col("capacity") / col("weight")), desc("path")
    )

    remaining_budget = (
        col("budget") - F.sum("capacity").over(running_window) + col("capacity")
    )
    rate = remaining_budget / F.sum("weight").over(reverse_window.rowsBetween(start, 0))
    share = least("capacity", col("weight") * F.max("rate").over(full_window))
    quota = col("reached") - lag("reached", default=0).over(sibling_window)
    return (
        children.withColumn("rate", rate)
        .withColumn("share", share)
        .withColumn("reached", floor(F.sum("share").over(running_window) + 0.5))
        .select("path", least("capacity", quota).alias("quota"))
    )


def _expand_epochs(rows: DataFrame, epoch_plan: DataFrame, seed: int) -> DataFrame:
    """Repeat each leaf's rows for its full `epochs`, then add a partial epoch of `rest` tokens."""
    sample_hash = xxhash64(lit(seed), "epochs", "doc_id", "tokens")
    sort_key = struct(sample_hash.alias("draw"), "row")
    partial_epoch_df = join_skewed_lookup(rows, epoch_plan.filter("rest > 0"), ["path"])
    cutoffs = _find_partial_epoch_cutoffs(
        partial_epoch_df.select("path", "tokens", "rest", sort_key.alias("turn"))
    )
    planned_df = join_skewed_lookup(
        rows, materialize(epoch_plan.join(cutoffs, "path", "left")), ["path"]
    )

    num_epochs = col("epochs") + when(sort_key <= col("last_turn"), 1).otherwise(0)
    epoch = explode(sequence(lit(0), (num_epochs - 1).cast("int")))
    is_cutoff = (col("epoch") == col("epochs")) & (sort_key == col("last_turn"))
    tokens_taken = when(is_cutoff, col("last_tokens")).otherwise(col("tokens"))
    return (
        planned_df.filter(num_epochs > 0)
        .withColumn("epoch", epoch)
        .withColumn("tokens_taken", tokens_taken)
    )


def _find_partial_epoch_cutoffs(rows: DataFrame) -> DataFrame:
    """Return the cutoff row's sort key (`last_turn`) and tokens used (`last_tokens`) per `path`."""
    for prefix_bits in _STRETCH_BITS:
        rows = rows.withColumn("stretch", shiftright("turn.draw", 64 - prefix_bits))
        buckets = rows.groupBy("path", "rest", "stretch").agg(
            F.sum("tokens").alias("tokens")
        )
        cutoff_buckets = materialize(
            _find_cutoff_rows(buckets, "stretch").drop("tokens")
        )
        rows = join_skewed_lookup(
            rows.drop("rest"), cutoff_buckets, ["path", "stretch"]
        )
    cutoffs = _find_cutoff_rows(rows, "turn")
    return cutoffs.selectExpr("path", "turn AS last_turn", "rest AS last_tokens")


def _find_cutoff_rows(rows: DataFrame, order_col: str) -> DataFrame:
    """Find each path's row where cumulative `tokens` reach `rest`; set `rest` to the remainder."""
    running_window = (
        Window.partitionBy("path")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    remaining_tokens = (
        col("rest") - F.sum("tokens").over(running_window) + col("tokens")
    )
    return rows.withColumn("rest", remaining_tokens).filter("rest BETWEEN 1 AND tokens")
