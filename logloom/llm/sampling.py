"""Training samples that are capped by row count and size, and independent of row order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit


def stratified_sample_by_hash(
    class_dfs: Sequence[DataFrame], hash_col: str, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample the rows with the smallest ``hash_col`` values from each class, and return them with a broadcast hint.

    ``label`` is the class's index in ``class_dfs``. Each class gets an equal share of ``max_rows`` and of
    ``max_bytes``, which limits the sum of the ``bytes`` column.
    """
    bytes_per_class = max_bytes // len(class_dfs)

    def sample_class(label: int, class_df: DataFrame) -> pa.Table:
        eligible_df = class_df.filter(col("bytes") <= bytes_per_class).select(
            hash_col, lit(label).alias("label"), "bytes"
        )
        candidates = (
            eligible_df.orderBy(hash_col).limit(max_rows // len(class_dfs)).toArrow()
        )
        return candidates.slice(
            0,
            np.searchsorted(
                candidates["bytes"].to_numpy().cumsum(), bytes_per_class, "right"
            ),
        )

    sample = pa.concat_tables(
        sample_class(label, class_df) for label, class_df in enumerate(class_dfs)
    )
    return broadcast(class_dfs[0].sparkSession.createDataFrame(sample))
