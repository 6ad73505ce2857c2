"""Clustering vectors around centroids, with exact integer arithmetic.

Vectors and centroids are turned into their Walsh-Hadamard coefficients, from
coarse (sums over long stretches of components) to fine. The transform keeps
squared distances up to a constant factor, so the differences of the first
coefficients already bound a distance from below. The search adds them up block
by block and drops every centroid whose part exceeds the whole distance of
another one; what is left at the end has all coefficients compared. Everything
is integer arithmetic, so ties are real ties.

The transform is linear: the sum of a cluster's vectors follows from the sum of
their coefficients, and each pass reads the coefficients alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mleval.llm.frames import stored

RESULTS = ["cluster", "distance", "cluster_inertia", "inertia", "centroid"]
#: Scaled components must stay below this for distances to fit in 64 bits.
LARGEST = 1 << 24
#: Vectors searched at once.
SLICE = 4096


def transform(vectors: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of each row, coarse ones first.

    The first 2^k coefficients tell the sums over 2^k equal stretches."""
    count, size = vectors.shape
    out = vectors
    half = size // 2
    while half:
        # sums and differences of the halves of every stretch; sums go first
        pairs = out.reshape(count, size // (2 * half), 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(count, size)
        half //= 2
    return out[:, _coarse_first(size)]


def _coarse_first(size: int) -> np.ndarray:
    """Order of the coefficients by the length of the stretches they compare."""
    bits = size.bit_length() - 1
    number = np.arange(size)
    return sum(((number >> b) & 1) << (bits - 1 - b) for b in range(bits)) if bits else number


def inverse(coefficients: np.ndarray) -> np.ndarray:
    """The vectors that have the given coefficients: the transform undoes
    itself but for a factor."""
    return transform(coefficients) // coefficients.shape[1]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of every vector and its squared distance, both given as
    coefficients; of equally near centroids the first."""
    count, size = vectors.shape
    distance = lambda a, b: np.einsum("ij,ij->i", a - b, a - b)
    upto = min(size, 8)
    coarse = vectors[:, None, :upto] - centroids[None, :, :upto]
    part = np.einsum("ijk,ijk->ij", coarse, coarse)
    bound = distance(vectors, centroids[part.argmin(axis=1)])
    row, centroid = np.nonzero(part <= bound[:, None])
    part = part[row, centroid]
    while upto < size:
        block = slice(upto, 2 * upto)
        part = part + distance(vectors[row, block], centroids[centroid, block])
        near = part <= bound[row]
        row, centroid, part = row[near], centroid[near], part[near]
        upto *= 2
    first = np.searchsorted(row, np.arange(count))
    best = np.minimum.reduceat(part, first) if count else part
    hit = np.flatnonzero(part == best[row])
    return centroid[hit[np.searchsorted(row[hit], np.arange(count))]], best // size


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, size)


def _to_coefficients(size: int, scale: int):
    """Integer coefficients of the usable vectors, beside all other columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            whole = np.floor(_matrix(batch.column("vector"), size) * float(scale))
            if len(whole) and np.abs(whole).max() >= LARGEST:
                raise ValueError(f"a component is {LARGEST // scale} or larger; scale the vectors down")
            flat = transform(whole.astype(np.int64)).ravel()
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, size), pa.int32()), pa.array(flat))
            yield pa.RecordBatch.from_arrays([batch.column("row"), lists], names=["row", "vector"])

    return run


def _slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            part = batch.slice(at, SLICE)
            yield part, _matrix(part.column("vector"), size)


def _cluster_sums(centroids: np.ndarray):
    """Per cluster the number and the summed coefficients of a task's vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, size = centroids.shape
        members, sums = np.zeros(count, dtype=np.int64), np.zeros((count, size), dtype=np.int64)
        for _, vectors in _slices(batches, size):
            cluster, _ = nearest(vectors, centroids)
            members += np.bincount(cluster, minlength=count)
            for c in np.unique(cluster):
                sums[c] += vectors[cluster == c].sum(axis=0)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(np.arange(count), pa.int32()), "members": members, "sums": sums.tolist()})

    return run


def _assign(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, vectors in _slices(batches, centroids.shape[1]):
            cluster, distance = nearest(vectors, centroids)
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(cluster, pa.int32()), pa.array(distance)], names=["row", "cluster", "distance"])

    return run


def cluster_vectors(
    table: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    size: int = 64,
    scale: int = 64,
    clusters: int = 16,
    rounds: int = 3,
    seed: int = 1,
) -> DataFrame:
    """Cluster the vectors of a table around `clusters` centroids.

    A component x counts as the whole number floor(`scale` * x). Rows take part
    whose vector has exactly `size` components (a power of two), none of them
    null, NaN or infinite; others, null vectors included, give no result row.
    The first centroids are the vectors with the smallest SHA-256 of
    "`seed`:id" (ties by the vector; a null id counts as empty text). Each round
    assigns every vector to its nearest centroid, of equally near ones to the
    first, and moves each centroid to the mean of its vectors, rounded down; one
    without vectors stays. Fewer vectors than `clusters` give fewer clusters.

    Returns the columns of `table` without the vector, and `cluster`, `distance`
    (squared, to the final centroid), `cluster_inertia` and `inertia` (distances
    summed over the cluster and over all) and `centroid` (its components), which
    replace columns of the same name. Repeated rows are vectors of their own; an
    empty table gives an empty result. Components of `LARGEST` / `scale` or more
    are refused with an error."""
    if size < 1 or size & (size - 1):
        raise ValueError("size must be a power of two")
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    names = [c for c in table.columns if c not in (vector_col, *RESULTS)]
    usable = table.filter(F.coalesce((F.size(vector) == size) & finite, F.lit(False)))
    usable = usable.select(F.struct(F.col(id_col).alias("id"), F.struct(*names).alias("rest")).alias("row"), vector.cast("array<double>").alias("vector"))
    kind = usable.schema["row"].dataType.simpleString()
    rows = stored(usable.mapInArrow(_to_coefficients(size, scale), f"row {kind}, vector array<long>"), "coefficients")

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("row.id").cast("string"), F.lit(""))), 256)
    start = rows.select(order.alias("order"), "vector").orderBy("order", "vector").limit(clusters).collect()
    centroids = np.array([r["vector"] for r in start], dtype=np.int64).reshape(-1, size)
    for _ in range(rounds if len(centroids) else 0):
        parts = rows.select("vector").mapInArrow(_cluster_sums(centroids), "cluster int, members long, sums array<long>")
        sums = F.array(*[F.sum(F.col("sums")[i]) for i in range(size)])
        centroids = centroids.copy()
        for r in parts.groupBy("cluster").agg(F.sum("members").alias("members"), sums.alias("sums")).filter("members > 0").collect():
            total = inverse(np.array([r["sums"]], dtype=np.int64))
            centroids[r["cluster"]] = transform(total // r["members"])[0]

    assigned = stored(rows.mapInArrow(_assign(centroids), f"row {kind}, cluster int, distance long"), "assigned")
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    # one value for each cluster, found by its number
    by_cluster = lambda values, kind: F.get(F.array(*[F.lit(v) for v in values]).cast(f"array<{kind}>"), F.col("cluster"))
    numbers = range(len(centroids))
    return assigned.select(
        *[F.col("row.rest")[c].alias(c) for c in names],
        "cluster",
        "distance",
        by_cluster([inertia.get(c, 0) for c in numbers], "long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        by_cluster([F.array(*[F.lit(int(x)) for x in c]) for c in inverse(centroids)], "array<long>").alias("centroid"),
    )
