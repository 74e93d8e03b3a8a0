"""Small embedding datasets for the tests."""

import math

import numpy as np

from tests.support import INF, NAN, make_df

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "vector",
    "cell",
    "distance",
    "group",
    "score",
    "rank",
    "cluster",
    "query_id",
    "n",
)


def make_invalid_rows(n_dimensions):
    """Build rows with null or non-finite embeddings, which every operator filters out."""
    invalid_vectors = [
        None,
        *([value, *[0.5] * (n_dimensions - 1)] for value in (None, NAN, INF, -INF)),
    ]
    return list(enumerate(invalid_vectors, start=9000))


def make_blobs(n_rows, n_dimensions, n_blobs, cluster_std, seed=0):
    """Generate Gaussian blobs around centres with widely varying norms."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(n_blobs, n_dimensions)) * rng.uniform(
        0.5, 1, (n_blobs, 1)
    )
    row_centres = centres[rng.integers(n_blobs, size=n_rows)]
    return list(
        enumerate(
            (row_centres + cluster_std * rng.normal(size=row_centres.shape)).tolist()
        )
    )


def make_embeddings_df(spark, rows):
    """Build a multi-partition DataFrame with extra columns that collide with internal names."""
    df = make_df(spark, EMBEDDING_SCHEMA, rows).repartition(3)
    return df.selectExpr("*", *[f"'extra' as `{name}`" for name in CONFLICTING_COLUMNS])


def integers(rows):
    """Return the valid rows with their vectors quantized to integers."""
    return [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in rows
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
