"""Top-k per group without sending a whole group to one task.

Rows are first ranked inside (group, salt) buckets, where the salt is a hash
of the row's tie-breaking key, and only each bucket's best k survive.  The
final ranking per group then sees at most k x buckets rows, however large
the group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SALT = "_topk_salt"


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                    k: int, rank_col: str = "rank", salt_of: Sequence[str] | None = None,
                    buckets: int = 64) -> DataFrame:
    """Keep the best ``k`` rows of each group by ``order``; number them 1..k.

    ``order`` must be a total order (end it with a unique key) so the ranks
    have no ties and no gaps.  ``salt_of`` names the columns hashed into the
    pre-selection buckets (default: every column).
    """
    salt_cols = list(salt_of or df.columns)
    salted = df.withColumn(_SALT, F.pmod(F.xxhash64(*salt_cols), F.lit(buckets)))
    w_local = Window.partitionBy(*group, _SALT).orderBy(*order)
    local = salted.withColumn("_local_rank", F.row_number().over(w_local)).where(
        F.col("_local_rank") <= k).drop("_local_rank", _SALT)
    w = Window.partitionBy(*group).orderBy(*order)
    return local.withColumn(rank_col, F.row_number().over(w).cast("int")).where(
        F.col(rank_col) <= k)
