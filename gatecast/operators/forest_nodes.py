"""Convert the trees of a fitted forest into a node table with readable feature names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatecast.functions.columns import array_literal
from gatecast.operators.encoding import Encoding
from gatecast.sources.files import escape_glob, list_matching_paths, read_parquet

# Read schema for the required fields of the Parquet table in which MLlib saves a forest's nodes.
_SAVED_NODES = (
    "treeID int, nodeData struct<id: int, impurityStats: array<double>, gain: double, leftChild: int, "
    "rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"
)


def describe_trees(
    spark: SparkSession, model_path: str, encoding: Encoding
) -> DataFrame:
    """Return one row per ``tree`` and ``node`` of the forest saved at ``model_path``; roots are node 0.

    A split has a ``feature``, either a ``threshold`` (values <= it go left) or a ``category`` (matches go
    right), a ``left_node``, a ``right_node`` and a Gini ``gain``; all of these are null for leaves.
    ``count_0`` and ``count_1`` are the node's bootstrap sample counts by label; ``prediction`` is the majority class.
    """
    data_paths = list_matching_paths(
        spark, f"{escape_glob(model_path)}/stages/*_RandomForestClassifier_*/data"
    )
    if not data_paths:
        raise ValueError(f"no forest is saved at {model_path}")
    raw_df = read_parquet(spark, _SAVED_NODES, *data_paths)
    slots = array_literal(
        (slot._asdict() for slot in encoding.slots),
        "struct<feature: string, category: string>",
    )
    nodes_df = raw_df.select(
        "treeID",
        "nodeData.*",
        F.get(slots, F.col("nodeData.split.featureIndex")).alias("slot"),
    )

    is_split = F.col("leftChild") >= 0
    split_value = F.get("split.leftCategoriesOrThreshold", 0)
    # MLlib may put either value of an indicator on the left; normalize so that matching rows always go right.
    should_swap = F.col("slot.category").isNotNull() & (split_value == 1)
    left = F.col("leftChild")
    right = F.col("rightChild")
    count_0, count_1 = (F.col("impurityStats")[label].cast("long") for label in (0, 1))
    return nodes_df.select(
        F.col("treeID").alias("tree"),
        F.col("id").alias("node"),
        "slot.feature",
        "slot.category",
        F.when(is_split & F.col("slot.category").isNull(), split_value).alias(
            "threshold"
        ),
        F.when(should_swap, right).when(is_split, left).alias("left_node"),
        F.when(should_swap, left).when(is_split, right).alias("right_node"),
        count_0.alias("count_0"),
        count_1.alias("count_1"),
        (count_1 > count_0).cast("double").alias("prediction"),
        F.when(is_split, F.col("gain")).alias("gain"),
    )


def compute_gain_importance(nodes_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's number of ``splits`` and ``gain_share`` of total Gini gain from ``describe_trees`` output.

    Each split's gain is weighted by its row count, and all indicators of a string feature are aggregated together.
    """
    weighted_gain = F.col("gain") * (F.col("count_0") + F.col("count_1"))
    feature_structs = [
        F.struct(
            F.lit(name).alias("feature"),
            F.count_if(F.col("feature") == name).alias("splits"),
            F.try_divide(
                F.sum(F.when(F.col("feature") == name, weighted_gain)),
                F.sum(weighted_gain),
            ).alias("gain_share"),
        )
        for name in features
    ]
    return (
        nodes_df.agg(F.array(*feature_structs).alias("features"))
        .select(F.inline("features"))
        .fillna(0.0)
    )


def to_stored_trees(nodes_df: DataFrame) -> DataFrame:
    """Convert ``describe_trees`` output to the ``stored_trees`` schema for a single task."""
    kind = F.when(F.col("feature").isNull(), "leaf").when(
        F.col("category").isNull(), "number"
    )
    return nodes_df.select(
        F.col("tree").cast("long"),
        F.col("node").cast("long"),
        kind.otherwise("category").alias("kind"),
        "feature",
        "category",
        "threshold",
        F.col("left_node").cast("long"),
        F.col("right_node").cast("long"),
        "count_0",
        "count_1",
    ).fillna(
        {
            "feature": "",
            "category": "",
            "threshold": 0.0,
            "left_node": -1,
            "right_node": -1,
        }
    )
