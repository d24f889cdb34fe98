"""Helpers for node-to-group assignments, represented as (node, label) rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col


def relabel_edges(
    edges: DataFrame, labels: DataFrame, *endpoint_columns: str
) -> DataFrame:
    """Replace the node id in each of `endpoint_columns` with its label."""
    for column in endpoint_columns:
        edges = (
            edges.join(labels.toDF(column, "_label"), column)
            .withColumn(column, col("_label"))
            .drop("_label")
        )
    return edges


def compose_labels(labels: DataFrame, coarse_labels: DataFrame) -> DataFrame:
    """Map each node's label through `coarse_labels`, leaving unmatched labels unchanged."""
    joined = labels.join(coarse_labels.toDF("label", "coarser"), "label", "left")
    return joined.select("node", coalesce("coarser", "label").alias("label"))


def label_by_min_node(labels: DataFrame, output_col: str) -> DataFrame:
    """Return each node with the minimum node id of its group in `output_col`."""
    return labels.join(
        labels.groupBy("label").agg(F.min("node").alias(output_col)), "label"
    ).select("node", output_col)
