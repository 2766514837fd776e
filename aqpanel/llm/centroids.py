"""Centroid clustering of embeddings in whole numbers, with Orchard's search for the nearest centroid.

Every centroid keeps a list of the others by distance. A vector starts at some centroid and walks along
that one's list; a closer centroid takes over with its own list. By the triangle inequality nothing
strictly beyond twice the vector's current distance can be closer, so the walk ends there. Arithmetic on
integers makes the result the same however the rows are spread.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqpanel.llm.storage import stored

# Components become multiples of 1 / SCALE.
SCALE = 64
# Beyond this size of a component, squared distances would not fit in 64 bits.
LARGEST = 1 << 25
# Vectors times centroids compared at a time.
BLOCK = 1 << 20


def whole_vectors(embeddings: DataFrame, size: int) -> DataFrame:
    """vec_id and vector, 32-bit little-endian integers floor(SCALE * x), of all usable embeddings.

    Left out are nulls, vectors of another size, and those with a null, infinite or NaN component or one
    that is too large (LARGEST / SCALE in magnitude).
    """

    def convert(batches):
        for batch in batches:
            column = batch.column("embedding")
            ids = batch.column("vec_id").filter(column.is_valid())
            column = column.drop_null()
            lengths = np.array(column.value_lengths(), np.int64)
            values = column.flatten()
            numbers = np.floor(np.array(values.fill_null(np.nan), np.float64) * SCALE)
            fits = lengths == size
            table = numbers[np.repeat(fits, lengths)].reshape(-1, size)
            good = np.abs(table) <= LARGEST  # false for NaN as well
            fits[fits] = good.all(axis=1)
            kept = table[good.all(axis=1)].astype("<i4")
            yield pa.RecordBatch.from_arrays(
                [ids.filter(pa.array(fits)), pa.array([row.tobytes() for row in kept], pa.binary())], ["vec_id", "vector"])

    return embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(
        convert, "vec_id long, vector binary")


class Centroids:
    """Centroids as rows of integers, with each one's neighbours by distance."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows.astype(np.int64)
        between = np.stack([((self.rows - row) ** 2).sum(axis=1) for row in self.rows])
        np.fill_diagonal(between, -1)
        self.order = np.argsort(between, axis=1, kind="stable")
        self.gaps = np.take_along_axis(between, self.order, axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector, the smaller number on ties, and its squared distance."""
        step = max(1, BLOCK // len(self.rows))
        parts = [self._search(vectors[k:k + step].astype(np.int64)) for k in range(0, len(vectors), step)]
        if not parts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return tuple(np.concatenate(column) for column in zip(*parts))

    def _search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        now = np.zeros(len(vectors), np.int64)
        distance = ((vectors - self.rows[0]) ** 2).sum(axis=1)
        seen = np.zeros((len(vectors), len(self.rows)), bool)
        seen[:, 0] = True
        # The first entry of every list is the centroid itself.
        place = np.ones(len(vectors), np.int64)
        going = np.arange(len(vectors))
        while True:
            going = going[place[going] < len(self.rows)]
            going = going[self.gaps[now[going], place[going]] <= 4 * distance[going]]
            if not len(going):
                return now, distance
            other = self.order[now[going], place[going]]
            place[going] += 1
            new = ~seen[going, other]
            row, other = going[new], other[new]
            seen[row, other] = True
            found = ((vectors[row] - self.rows[other]) ** 2).sum(axis=1)
            closer = (found < distance[row]) | (found == distance[row]) & (other < now[row])
            row = row[closer]
            now[row], distance[row], place[row] = other[closer], found[closer], 1


def _table(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("vector").to_pylist()), "<i4").reshape(-1, size)


def _moments(vectors: DataFrame, centroids: Centroids, size: int) -> dict[int, tuple[int, int, list[int]]]:
    """Per non-empty cluster: its vectors' count, their summed distance and their componentwise sum.

    Each task adds up its own vectors first and passes on a row per cluster and component.
    """

    def add(batches):
        k = len(centroids.rows)
        total = np.zeros((k, size + 2), np.int64)
        for batch in batches:
            table = _table(batch, size)
            cluster, distance = centroids.nearest(table)
            for c in np.unique(cluster):
                own = cluster == c
                total[c] += np.concatenate([[own.sum(), distance[own].sum()], table[own].sum(axis=0, dtype=np.int64)])
        c, part = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(c), pa.array(part), pa.array(total[c, part])], ["cluster", "part", "value"])

    parts = vectors.mapInArrow(add, "cluster long, part long, value long")
    out: dict[int, list[int]] = {}
    for r in parts.groupBy("cluster", "part").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect():
        out.setdefault(r.cluster, [0] * (size + 2))[r.part] = int(r.value)
    return {c: (v[0], v[1], v[2:]) for c, v in out.items()}


def cluster(embeddings: DataFrame, clusters: int, rounds: int, size: int, seed: int = 1) -> DataFrame:
    """The cluster of every usable vector after `rounds` rounds of k-means.

    embeddings: vec_id and embedding, an array of numbers; other columns are ignored. See `whole_vectors`
    for what is left out. The first centroids are the vectors whose `<seed>:<vec_id>` has the smallest
    SHA-256, repeated rows included; with fewer vectors there are fewer centroids, without any the result
    is empty. Returns vec_id, cluster, distance (squared, in units of 1 / SCALE), cluster_inertia and
    inertia (distances added up over the cluster and over all) and centroid_sha256.
    """
    vectors = stored(whole_vectors(embeddings, size), "vectors")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("null")))
    first = vectors.select(F.sha2(name, 256).alias("hash"), "vector").orderBy("hash", "vector").limit(clusters).collect()
    schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return vectors.sparkSession.createDataFrame([], schema)
    centroids = Centroids(np.stack([np.frombuffer(r.vector, "<i4") for r in first]))
    for _ in range(rounds):
        moved = centroids.rows.copy()
        for c, (n, _, total) in _moments(vectors, centroids, size).items():
            moved[c] = [value // n for value in total]
        centroids = Centroids(moved)
    inertia = {c: spread for c, (_, spread, _) in _moments(vectors, centroids, size).items()}
    own = np.array([inertia.get(c, 0) for c in range(len(centroids.rows))], np.int64)
    digests = np.array([hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.rows.tolist()])
    whole = sum(inertia.values())

    def assign(batches):
        for batch in batches:
            found, distance = centroids.nearest(_table(batch, size))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(found.astype(np.int32)), pa.array(distance), pa.array(own[found]),
                 pa.array(np.full(len(found), whole)), pa.array(digests[found].tolist(), pa.string())],
                ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    return vectors.mapInArrow(assign, schema)
