"""Process texts and sum over rows inside Spark tasks, with memory usage independent of partition size."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrates.functions.arrays import to_list_array, to_matrix
from panelrates.functions.columns import ColumnOrName
from panelrates.llm.arrays import SLICE_BYTES, iter_text_slices
from panelrates.tasks import Batches, apply_arrow_udf, map_batches


def apply_to_texts(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: ColumnOrName,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a text column in size-bounded slices of whole texts, treating nulls as empty strings."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts, slice_bytes)]
        )

    return apply_arrow_udf(apply_in_slices, result_type, F.make_valid_utf8(text))


def sum_over_partitions(
    df: DataFrame,
    batch_to_matrix: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum per-batch matrices of a fixed ``shape``, first within each partition and then by matrix row in Spark."""
    n_rows, n_cols = shape

    def sum_partition(batches: Batches) -> Batches:
        total = sum(map(batch_to_matrix, batches), np.zeros(shape))
        if total.any():
            matrix_rows = to_list_array(total.ravel(), np.arange(n_rows + 1) * n_cols)
            yield pa.record_batch({"line": np.arange(n_rows), "sums": matrix_rows})

    vector_sum = vector_to_array(Summarizer.sum(array_to_vector(F.col("sums"))))
    partial_sums = map_batches(df, sum_partition, "line bigint, sums array<double>")
    matrix_rows = partial_sums.groupBy("line").agg(vector_sum.alias("sums")).toArrow()
    total = np.zeros(shape)
    total[matrix_rows["line"].to_numpy()] = to_matrix(matrix_rows["sums"], n_cols)
    return total
