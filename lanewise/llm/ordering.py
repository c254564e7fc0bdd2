"""Per-group prefix sums in hash order, without sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.operators.skew import lookup_join

_BANDS_PER_TASK = 4


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the sum of `amount` over preceding rows in the same group. `group_col` must not contain nulls.

    The first of `order_cols` must be a 64-bit hash. Its high bits range-partition each group into bands that are
    summed and sorted independently, so even a skewed group is spread across all tasks. The result does not depend on
    the number of bands. `df` is read twice.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    band_bits = (_BANDS_PER_TASK * n_partitions).bit_length()
    banded = df.withColumns(
        {"_band": F.shiftright(order_cols[0], 64 - band_bits), "_amount": amount}
    )

    def sum_preceding(window: Window) -> Column:
        return F.coalesce(
            F.sum("_amount").over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )

    bands = banded.groupBy(group_col, "_band").agg(F.sum("_amount").alias("_amount"))
    bands = bands.select(
        group_col,
        "_band",
        sum_preceding(Window.partitionBy(group_col).orderBy("_band")).alias(
            "_before_band"
        ),
    )
    local_sums = banded.withColumn(
        "_in_band",
        sum_preceding(Window.partitionBy(group_col, "_band").orderBy(*order_cols)),
    )
    joined = lookup_join(local_sums, bands, [group_col, "_band"], "inner")
    return joined.select(
        *df.columns, (F.col("_before_band") + F.col("_in_band")).alias(output_col)
    )
