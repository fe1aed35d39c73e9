"""Clusters of vectors around centroids, on vectors kept as codes of their parts.

Vectors are cut into blocks of neighbouring components. Within a stretch of
vectors, each block's distinct values form a dictionary and every vector keeps
only its code, which loses nothing and takes a fraction of the space. A round
measures each dictionary entry against every centroid once; a vector's distance
is the sum of its codes' distances. Copies of a vector have equal codes.

Components are taken as integers, ``floor(scale * x)``, and all sums are exact.
Vectors that are null, of another length or with a null or non-finite component
are left out. Ties go to the smaller centroid number; a centroid without vectors
stays where it is. Null and repeated ids are clustered row by row. With fewer
vectors than clusters, each vector starts one; an empty table gives no rows.
Components beyond 2**27 after scaling stop the run, because distances would pass 64 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncaudit.sources.workdir import work_dir

BLOCK = 2  # components of a block
STRETCH = 50_000  # vectors that share dictionaries; their codes fit into two bytes
SLICE = 4_000  # vectors measured at a time
LARGEST = 1 << 27


def usable(vector: str, dims: int) -> Column:
    """Whether a vector has ``dims`` components, all of them finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) == dims) & finite, F.lit(False))


def _integers(vectors: pa.Array, dims: int, scale: int) -> np.ndarray:
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if np.abs(values, out=np.zeros_like(values)).max(initial=0) > LARGEST:
        raise ValueError(f"a component times {scale} is beyond {LARGEST}; scale the vectors down")
    return values.astype(np.int64).reshape(-1, dims)


def _encode(batches, dims: int, scale: int) -> Iterator[pa.RecordBatch]:
    """One row for each stretch of vectors: ids, sizes of the dictionaries, their entries, and all codes."""
    def row(ids, parts):
        values = np.concatenate(parts)
        sizes, entries, codes = [], [], []
        for at in range(0, dims, BLOCK):
            block = values[:, at:at + BLOCK]
            key = np.zeros(len(block), np.int64)
            for column in block.T:
                key = (key << 29) + column + LARGEST
            _, first, code = np.unique(key, return_index=True, return_inverse=True)
            sizes.append(len(first))
            entries.append(block[first].astype(np.int32).tobytes())
            codes.append(code.astype(np.uint16).tobytes())
        return pa.RecordBatch.from_arrays(
            [pa.array([pa.concat_arrays(ids).to_pylist()], pa.list_(ids[0].type)), pa.array([sizes], pa.list_(pa.int32())),
             pa.array([b"".join(entries)], pa.binary()), pa.array([b"".join(codes)], pa.binary())],
            ["ids", "sizes", "entries", "codes"])

    ids, parts, size = [], [], 0
    for batch in batches:
        for lo in range(0, len(batch), STRETCH):
            piece = batch.slice(lo, STRETCH)
            if size + len(piece) > STRETCH:
                yield row(ids, parts)
                ids, parts, size = [], [], 0
            if len(piece):
                ids.append(piece.column(0))
                parts.append(_integers(piece.column(1), dims, scale))
                size += len(piece)
    if size:
        yield row(ids, parts)


def _stretches(batches, dims: int) -> Iterator[tuple[pa.Array, list[tuple[np.ndarray, np.ndarray]]]]:
    """The ids of each stretch, and for each block its dictionary and the vectors' codes."""
    for batch in batches:
        for i in range(len(batch)):
            ids = batch.column(0)[i].values
            entries, codes = (np.frombuffer(batch.column(c)[i].as_buffer(), t) for c, t in ((2, np.int32), (3, np.uint16)))
            blocks, used = [], 0
            for b, size in enumerate(batch.column(1)[i].as_py()):
                width = min(BLOCK, dims - b * BLOCK)
                blocks.append((entries[used:used + size * width].reshape(size, width).astype(np.int64),
                               codes[b * len(ids):(b + 1) * len(ids)]))
                used += size * width
            yield ids, blocks


def _nearest(blocks, centroids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each vector its nearest centroid and the squared distance."""
    tables = []
    for b, (entries, _) in enumerate(blocks):
        apart = entries[:, None, :] - centroids[None, :, b * BLOCK:b * BLOCK + entries.shape[1]]
        tables.append((apart * apart).sum(axis=2))
    cluster, distance = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for lo in range(0, n, SLICE):
        total = np.zeros((min(SLICE, n - lo), len(centroids)), np.int64)
        for table, (_, codes) in zip(tables, blocks):
            total += table[codes[lo:lo + SLICE]]
        cluster[lo:lo + SLICE] = total.argmin(axis=1)
        distance[lo:lo + SLICE] = total.min(axis=1)
    return cluster, distance


def _sums(batches, dims: int, centroids: np.ndarray):
    """Number of vectors and sum of each component, by cluster and stretch."""
    for ids, blocks in _stretches(batches, dims):
        cluster, _ = _nearest(blocks, centroids, len(ids))
        order = np.argsort(cluster, kind="stable")
        found, start = np.unique(cluster[order], return_index=True)
        sums = np.concatenate([np.add.reduceat(entries[codes[order]], start, axis=0) for entries, codes in blocks], axis=1)
        size = np.diff(np.append(start, len(order)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(found, dims)), pa.array(np.tile(np.arange(dims), len(found))),
             pa.array(np.repeat(size, dims)), pa.array(sums.ravel())], ["cluster", "place", "n", "total"])


def _assigned(batches, dims: int, centroids: np.ndarray):
    for ids, blocks in _stretches(batches, dims):
        cluster, distance = _nearest(blocks, centroids, len(ids))
        yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", clusters: int = 40,
                    rounds: int = 5, dims: int = 64, scale: int = 256, seed: int = 2) -> DataFrame:
    """Each vector's ``vec_id``, ``cluster`` and ``distance`` (squared), with its cluster's figures.

    ``cluster_inertia`` and ``inertia`` sum the distances of the cluster and of
    all vectors; ``centroid_sha256`` identifies the final centroid. The first
    centroids are the vectors whose id gives the smallest digest with ``seed``.
    """
    spark = vectors.sparkSession
    work_dir(spark)
    kept = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).filter(usable("vector", dims))
    id_type = kept.schema["id"].dataType.simpleString()
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = kept.orderBy(digest, "vector").limit(clusters).select("vector").toArrow().column(0)
    centroids = _integers(pa.concat_arrays(first.chunks), dims, scale) if len(first) else np.zeros((1, dims), np.int64)

    encoded = kept.mapInArrow(partial(_encode, dims=dims, scale=scale),
                              f"ids array<{id_type}>, sizes array<int>, entries binary, codes binary").checkpoint()
    for _ in range(rounds):
        moved = encoded.mapInArrow(partial(_sums, dims=dims, centroids=centroids), "cluster long, place long, n long, total long") \
            .groupBy("cluster", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).toArrow()
        cluster, place, n, total = (moved.column(c).to_numpy() for c in ("cluster", "place", "n", "total"))
        centroids = centroids.copy()
        centroids[cluster, place] = total // n

    assigned = encoded.mapInArrow(partial(_assigned, dims=dims, centroids=centroids),
                                  f"id {id_type}, cluster int, distance long").checkpoint()
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    figures = [(c, inertia.get(c, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest())
               for c, centroid in enumerate(centroids)]
    named = spark.createDataFrame(figures, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(named), "cluster") \
        .select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
