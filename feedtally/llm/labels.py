"""Join labels to documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from feedtally.llm.columns import sanitize_utf8
from feedtally.llm.lookups import join_by_size


def join_labels(
    docs: DataFrame, labels: DataFrame, label_col: str, how: str = "inner"
) -> DataFrame:
    """Return each document's `doc_id` and `text`, with `label_col` from `labels` as `label`.

    Values other than 0 and 1 are ignored. Multiple labels for a document are resolved by majority
    vote, with ties going to 1.
    """
    raw_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    majority_vote = (avg("label") >= 0.5).cast("int").alias("label")
    resolved_labels = (
        raw_labels.filter("label IN (0, 1)").groupBy("doc_id").agg(majority_vote)
    )
    return join_by_size(
        docs.select("doc_id", sanitize_utf8()), resolved_labels, ["doc_id"], how
    )
