"""Exact per-group percentiles of integer values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def exact_percentiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, percents: dict[str, int]
) -> DataFrame:
    """Return each group's `count` and a nearest-rank percentile column for each entry in `percents`.

    Rows are pre-aggregated by value before the shuffle, so the sort scales with a group's number of distinct
    values, such as whole seconds, rather than its row count.
    """
    group_window = Window.partitionBy(*group_cols)
    histogram = df.groupBy(*group_cols, value_col).count()
    histogram = histogram.withColumns(
        {
            "_up_to": F.sum("count").over(group_window.orderBy(value_col)),
            "_total": F.sum("count").over(group_window),
        }
    )
    percentile_exprs = (
        F.min(
            when(col("_up_to") * 100 >= col("_total") * percent, col(value_col))
        ).alias(name)
        for name, percent in percents.items()
    )
    return histogram.groupBy(*group_cols).agg(
        F.sum("count").alias("count"), *percentile_exprs
    )
