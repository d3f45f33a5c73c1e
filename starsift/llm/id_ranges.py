"""Bucket documents by id range without evaluating any other column."""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.skew import compute_range_bounds

_NULL_ID_SENTINEL = -1e19


def with_id_range(documents: DataFrame, output_col: str, num_ranges: int) -> DataFrame:
    """Set ``output_col`` to a range index below ``num_ranges``, non-decreasing in ``doc_id``.

    Null ids sort first, and ranges have similar row counts. Only the ids are read to find the
    boundaries, whereas ``repartitionByRange`` would execute the full plan an extra time.
    """
    position = F.coalesce(F.col("doc_id").cast("double"), F.lit(_NULL_ID_SENTINEL))
    with_position = documents.withColumn("_position", position)
    if not (bounds := compute_range_bounds(with_position, "_position", num_ranges)):
        return documents.withColumn(output_col, F.lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *bounds, math.inf],
        inputCol="_position",
        outputCol=output_col,
    )
    bucketed = bucketizer.transform(with_position.drop(output_col))
    return bucketed.withColumn(output_col, F.col(output_col).cast("int")).drop(
        "_position"
    )
