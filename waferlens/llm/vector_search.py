"""Approximate nearest neighbours by largest inner product, with an adaptive dimension scan.

An index splits the vectors into lists around k-means centers. A query looks
into the lists nearest to it. There, vectors are rotated at random and read in
blocks of columns: after each block, a hypothesis test on the partial distance
tells whether a candidate can still be among the nearest, and most are
abandoned early (Gao and Long, "High-Dimensional Approximate Nearest Neighbor
Search: with Reliable and Efficient Distance Comparison Operations", 2023).
What is left is scored exactly, in double precision, on the original vectors.

One added coordinate gives all vectors the same length, so that the nearest
vector is the one with the largest inner product.

Only the index is fitted on a sample (``SAMPLE_ROWS``); every vector is
indexed. The sample also tells how many lists a query must look into. Equal
vectors are searched once, with their least ids: no more than one over the
number of neighbours asked for can be among the nearest. Lists are cut into
blocks of bounded size, so no task holds a whole list.

Vectors that are null or zero, or that hold null or non-finite components, and
rows without an id take no part, as queries or as candidates. Repeated rows
count once. An id with several vectors is a row for each. All vectors that take
part must have the same number of components.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that the index is fitted on, at most. They pass through the driver.
SAMPLE_ROWS = 32_768
#: Lists of an index, at most; fewer for small tables.
MOST_LISTS = 1024
#: Share of the sample's true neighbours that must lie in the lists a query looks into.
SAMPLE_RECALL = 0.97
#: Candidates and queries that meet in one group, about.
CANDIDATE_ROWS, QUERY_ROWS = 8192, 1024
#: Columns that are read between two tests, and the test's strictness: a candidate is dropped
#: if its distance would be this many deviations off.
BLOCK_COLUMNS, DEVIATIONS = 16, 2.1


@dataclass(frozen=True)
class VectorIndex:
    """``centers`` of the lists, the greatest vector length, a rotation, and how many lists to look into."""

    longest: float
    centers: np.ndarray
    rotation: np.ndarray
    probes: int


def _levelled(x: np.ndarray, longest: float) -> np.ndarray:
    """Vectors in units of ``longest``, with a coordinate that makes up for what their length lacks."""
    x = x / longest
    return np.concatenate([x, np.sqrt(np.maximum(0, 1 - (x * x).sum(axis=1, keepdims=True)))], axis=1)


def _directions(q: np.ndarray) -> np.ndarray:
    """Queries at unit length; their added coordinate is zero."""
    q = q / np.abs(q).max(axis=1, keepdims=True)
    return np.concatenate([q / np.sqrt((q * q).sum(axis=1, keepdims=True)), np.zeros((len(q), 1))], axis=1)


def _to_centers(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distances to all centers, but for each row's own square."""
    return (centers * centers).sum(axis=1) - 2 * x @ centers.T


def _k_means(x: np.ndarray, k: int, random: np.random.Generator, steps: int = 8) -> np.ndarray:
    centers = x[random.choice(len(x), k, replace=False)]
    for _ in range(steps):
        nearest = _to_centers(x, centers).argmin(axis=1)
        sums = np.zeros_like(centers)
        np.add.at(sums, nearest, x)
        n = np.bincount(nearest, minlength=k)[:, None]
        centers = np.where(n > 0, sums / np.maximum(n, 1), centers)
    return centers


def _probes(x: np.ndarray, originals: np.ndarray, centers: np.ndarray, k: int, recall: float) -> int:
    """Lists that hold ``recall`` of the sample's neighbours of some of its vectors."""
    q = _directions(originals[:256])
    near = q @ x.T
    near[np.arange(len(q)), np.arange(len(q))] = -np.inf
    k = min(k, len(x) - 1)
    if k < 1:
        return len(centers)
    found = np.argpartition(-near, k - 1, axis=1)[:, :k]
    order = _to_centers(q, centers).argsort(axis=1).argsort(axis=1)
    place = np.take_along_axis(order, _to_centers(x, centers).argmin(axis=1)[found], axis=1)
    return int(np.quantile(place, recall, method="higher")) + 1


def usable_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id, vector`` of the rows that take part, in double precision."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda v: v != 0))


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)


def fit_index(vectors: DataFrame, k: int = 20, sample_rows: int = SAMPLE_ROWS, recall: float = SAMPLE_RECALL,
              seed: int = 1) -> VectorIndex | None:
    """Fit an index for ``id, vector`` rows on those with the least hashes; None if there are none."""
    most = F.array_max(F.transform("vector", F.abs))
    length = most * F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, v: total + (v / most) * (v / most)))
    n, longest = vectors.agg(F.count("*"), F.max(length)).first()
    if not n:
        return None
    sample = vectors.orderBy(F.xxhash64("vector", "id")).limit(sample_rows).select("vector").toArrow()
    originals, random = _matrix(sample.column("vector")), np.random.default_rng(seed)
    x = _levelled(originals, longest)
    centers = _k_means(x, min(MOST_LISTS, int(n ** 0.5), len(x)), random)
    rotation = np.linalg.qr(random.standard_normal((x.shape[1],) * 2))[0]
    return VectorIndex(longest, centers, rotation, _probes(x, originals, centers, k, recall))


def scan(q: np.ndarray, c: np.ndarray, k: int, rows: int = 2048) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rotated queries and candidates that hold each query's ``k`` nearest.

    A candidate's distance over the first columns, scaled up to all columns,
    stays within a known margin of its full distance. One that is beyond the
    k-th best distance so far by more than this margin is abandoned.
    """
    columns = c.shape[1]
    best = np.full((len(q), k), np.inf)
    queries, candidates, distances = [], [], []
    # The first few candidates are read in full, to have distances to compare with.
    cuts = [0, *range(min(4 * k, len(c)), len(c), rows), len(c)]
    for low, high in zip(cuts, cuts[1:]):
        if low == high:
            continue
        part, limit = c[low:high], best[:, -1]
        qi, ci = np.divmod(np.arange(len(q) * len(part)), len(part))
        far = np.zeros(len(qi))
        for at in range(0, columns, BLOCK_COLUMNS):
            to = min(at + BLOCK_COLUMNS, columns)
            if at:
                gap = q[qi, at:to] - part[ci, at:to]
                far += np.einsum("ij,ij->i", gap, gap)
            else:
                x, y = q[:, :to], part[:, :to]
                far = np.maximum(0, (x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * x @ y.T).ravel()
            margin = (1 + DEVIATIONS / to ** 0.5) ** 2 if to < columns else 1 + 1e-9
            alive = far * (columns / to) <= limit[qi] * margin
            qi, ci, far = qi[alive], ci[alive], far[alive]
        seen = np.full((len(q), len(part)), np.inf)
        seen[qi, ci] = far
        best = np.sort(np.partition(np.concatenate([best, seen], axis=1), k - 1, axis=1)[:, :k], axis=1)
        queries.append(qi), candidates.append(ci + low), distances.append(far)
    qi, ci, far = map(np.concatenate, (queries, candidates, distances))
    near = far <= best[qi, -1] * (1 + 1e-9) + 1e-12
    return qi[near], ci[near]


def _nearest_in_group(queries: pa.Table, found: pa.Table, index: VectorIndex, k: int) -> pa.Table:
    """The ``k`` best rows of one block of candidates for each of its queries."""
    names, out = ["query_id", "query_key", "vec_id", "score"], []
    if len(queries) and len(found):
        originals, ids = _matrix(found.column("vector")), found.column("ids").combine_chunks()
        first, each = ids.offsets.to_numpy(), np.diff(ids.offsets.to_numpy())
        ids = ids.values.to_numpy()
        c = _levelled(originals, index.longest) @ index.rotation
        for at in range(0, len(queries), 64):
            part = queries.slice(at, 64)
            q, own = _matrix(part.column("vector")), part.column("id").to_numpy()
            # One more than asked for, as a query may find itself.
            qi, ci = scan(_directions(q) @ index.rotation, c, k + 1)
            score = (q[qi] * originals[ci]).sum(axis=1)
            # Equal vectors have one row with several ids.
            row = np.repeat(np.arange(len(qi)), each[ci])
            place = np.arange(len(row)) - np.repeat(np.cumsum(each[ci]) - each[ci], each[ci])
            vec = ids[first[ci[row]] + place]
            other = vec != own[qi[row]]
            qi, vec, score = qi[row][other], vec[other], score[row][other]
            order = np.lexsort((vec, -score, qi))
            qi, vec, score = qi[order], vec[order], score[order]
            top = np.arange(len(qi)) - np.searchsorted(qi, qi) < k
            qi, vec, score = qi[top], vec[top], score[top]
            out.append(pa.table([part.column("id").take(qi), part.column("key").take(qi), vec, score], names))
    return pa.concat_tables(out) if out else pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.float64())], names)


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, index: VectorIndex | None, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: up to ``k`` rows of largest inner product per query, ties to the smaller id.

    ``queries`` and ``vectors`` have the columns ``id`` (long) and ``vector``,
    as ``usable_vectors`` gives them. A query's own id is never found.
    """
    schema = "query_id long, rank int, vec_id long, score double"
    if index is None:
        return vectors.sparkSession.createDataFrame([], schema)
    lists = len(index.centers)

    def listed(batches):
        for batch in batches:
            near = _to_centers(_levelled(_matrix(batch.column("vector")), index.longest), index.centers).argmin(axis=1)
            yield batch.append_column("list", pa.array(near.astype(np.int32)))

    def probing(batches):
        for batch in batches:
            far = _to_centers(_directions(_matrix(batch.column("vector"))), index.centers)
            near = far.argsort(axis=1)[:, :index.probes].astype(np.int32)
            yield batch.append_column("lists", pa.array(list(near), pa.list_(pa.int32())))

    least = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    distinct = (vectors.withColumn("n", least).where(F.col("n") <= k + 1).groupBy("vector").agg(F.collect_set("id").alias("ids"))
                .mapInArrow(listed, "vector array<double>, ids array<long>, list int").checkpoint())
    queries = (queries.distinct().select("id", F.xxhash64("vector").alias("key"), "vector")
               .mapInArrow(probing, "id long, key long, vector array<double>, lists array<int>").checkpoint())
    # Sizes by list, of which there are MOST_LISTS at most, decide how finely each is cut.
    sizes = dict(distinct.groupBy("list").count().collect())
    asked = dict(queries.select(F.explode("lists")).groupBy("col").count().collect())
    cuts = F.array(*[F.struct(F.lit(-(-sizes.get(i, 0) // CANDIDATE_ROWS)).alias("c"), F.lit(-(-asked.get(i, 0) // QUERY_ROWS)).alias("q"))
                     for i in range(lists)])
    each = F.get(cuts, F.col("list"))

    def dealt(df: DataFrame, own: str, other: str, key: str) -> DataFrame:
        """Give each row a block of its own side, and send it to every block of the other side."""
        df = df.withColumn(own, F.pmod(F.xxhash64(key), F.greatest(each[own], F.lit(1))).cast("int"))
        return df.withColumn(other, F.explode(F.sequence(F.lit(1), each[other]))).where(each[other] > 0)

    block = ["list", "c", "q"]
    asking = dealt(queries.withColumn("list", F.explode("lists")).drop("lists"), "q", "c", "id").withColumn("c", F.col("c") - 1)
    held = dealt(distinct, "c", "q", "vector").withColumn("q", F.col("q") - 1)
    found = asking.groupBy(*block).cogroup(held.groupBy(*block)).applyInArrow(
        lambda left, right: _nearest_in_group(left, right, index, k), "query_id long, query_key long, vec_id long, score double")
    best = Window.partitionBy("query_id", "query_key").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
