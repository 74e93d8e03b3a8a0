"""Integer-quantized embeddings, whose scores and distances are exact on every machine."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, forall, transform

from factorloom.llm.batches import to_ragged

QUANTIZATION_SCALE = 1024
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

# If the product of two vectors' norms is below this, every partial sum is exact as a double.
_MAX_EXACT_DOUBLE = 2**52


def quantize_embeddings(
    embeddings: DataFrame, scale: int = QUANTIZATION_SCALE
) -> DataFrame:
    """Return vec_id and `vector`, with floor(scale * x) for each component x of `embedding`.

    Embeddings that are null or have a null, NaN or infinite component are dropped. Components that
    overflow are clamped to the int64 range.
    """
    components = col("embedding").cast("array<double>")
    return embeddings.where(forall(components, lambda x: F.abs(x) < math.inf)).select(
        col("vec_id").cast("long"),
        transform(components, lambda x: floor(x * scale)).alias("vector"),
    )


def as_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to `width`."""
    values, offsets = to_ragged(vectors)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix


def inner_products(
    left: np.ndarray, right: np.ndarray, batch_size: int
) -> Iterator[np.ndarray]:
    """Yield exact inner products of each batch of `left` with all of `right`, clamped to int64."""
    right_float = right.astype(float)
    right_norms = np.linalg.norm(right_float, axis=1)
    for start in range(0, len(left), batch_size):
        batch = left[start : start + batch_size]
        products = batch.astype(float) @ right_float.T
        batch_norms = np.linalg.norm(batch, axis=1)
        if batch_norms.max() * right_norms.max() < _MAX_EXACT_DOUBLE:
            yield products.astype(np.int64)
            continue
        is_large = np.outer(batch_norms, right_norms) >= _MAX_EXACT_DOUBLE
        exact_products = np.where(is_large, 0, products).astype(np.int64)
        for row, column in np.argwhere(is_large):
            product = batch[row].astype(object) @ right[column].astype(object)
            exact_products[row, column] = max(LONG_MIN, min(product, LONG_MAX))
        yield exact_products


def upcast_if_overflow(*matrices: np.ndarray) -> list[np.ndarray]:
    """Cast the matrices to int64, or to Python ints if a squared row distance could overflow."""
    extrema = [
        int(value)
        for matrix in matrices
        for value in (matrix.min(initial=0), matrix.max(initial=0))
    ]
    dtype = (
        np.int64
        if matrices[0].shape[1] * (max(extrema) - min(extrema)) ** 2 <= LONG_MAX
        else object
    )
    return [matrix.astype(dtype, copy=False) for matrix in matrices]
