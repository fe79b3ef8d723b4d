"""Near-duplicate vectors by cosine, found by counting collisions on random projections.

Vectors are dealt to cells by which half of several projections they lie on,
over enough independent tables that a pair at the least cosine shares a cell
with chance ``recall``. Within a cell the vectors are sorted along many further
one-dimensional projections; around each vector lies a window, and a pair that
lies within it on enough projections is verified in double precision. The window
is two standard deviations of a pair at the least cosine, and the count is the
highest that such a pair reaches with chance ``COUNT_RECALL``.

Defined cases: vectors that are null, empty or zero or hold null or non-finite
components link with nothing, vectors of other lengths neither. Equal vectors
are compared once and counted each. Rows with a null id are ignored.
"""

from __future__ import annotations

from functools import lru_cache
from math import acos, ceil, comb, erf, log, log2, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from mavuno.llm.groups import by_task, connected_components, cut_lineage, deal_buckets, spanning_links, whole_tasks

COUNT_RECALL = 0.998
PROJECTIONS = 24
WINDOW = 2.0


@lru_cache(maxsize=16)
def directions(size: int, count: int, seed: int) -> np.ndarray:
    """Fixed random directions for vectors of ``size`` components."""
    return np.random.default_rng((seed, size)).standard_normal((size, count))


def least_count(projections: int, inside: float, recall: float) -> int:
    """The highest count that a binomial variable reaches with chance ``recall``."""
    reached = 0.0
    for count in range(projections, -1, -1):
        reached += comb(projections, count) * inside**count * (1 - inside) ** (projections - count)
        if reached >= recall:
            return count
    return 0


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def colliding(vectors: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs i < j of unit vectors that lie in each other's window on enough projections."""
    n, near = len(vectors), sqrt(2 * (1 - cosine))
    counts = np.zeros(n * n, np.uint8)
    for along in (vectors @ directions(vectors.shape[1], PROJECTIONS, 1)).T:
        order = np.argsort(along)
        upto = np.searchsorted(along[order], along[order] + WINDOW * near, side="right")
        size = upto - np.arange(n) - 1
        first = np.repeat(np.arange(n), size)
        second = first + 1 + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        a, b = order[first], order[second]
        counts[np.minimum(a, b) * n + np.maximum(a, b)] += 1
    found = np.flatnonzero(counts >= least_count(PROJECTIONS, erf(WINDOW / sqrt(2)), COUNT_RECALL))
    return found // n, found % n


def near_vectors(vectors: DataFrame, cosine: float = 0.9, recall: float = 0.97, cell: int = 500, max_rows: int = 2000) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of ``vectors`` (vec_id, embedding).

    ``cell`` is the number of distinct vectors aimed at in each cell.
    """
    # Single-precision vectors are shuffled as they are, in half the bytes, and widened where they are compared.
    stored = "array<float>" if vectors.schema["embedding"].dataType == ArrayType(FloatType()) else "array<double>"
    rows = vectors.select("vec_id", F.col("embedding").cast(stored).alias("embedding")).filter("vec_id is not null")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    classes = cut_lineage(rows.filter(usable).groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")))
    bits = max(1, round(log2(max(2, classes.count() / cell))))
    tables = ceil(log(1 - recall) / log(1 - (1 - acos(cosine) / pi) ** bits))

    def cells_of(vectors: pa.Array) -> pa.Array:
        found = []
        for vector in vectors:
            values = vector.values.to_numpy(zero_copy_only=False)
            halves = (values @ directions(len(values), tables * bits, 0) > 0).reshape(tables, bits)
            found.append(halves @ (1 << np.arange(bits)))
        return pa.array(found, pa.list_(pa.int64()))

    cells_of.__annotations__ = {"vectors": pa.Array, "return": pa.Array}
    placed = classes.withColumn("cells", F.arrow_udf(cells_of, "array<long>")("embedding"))
    dealt = placed.select("*", F.posexplode("cells").alias("place", "cell"))
    dealt = dealt.withColumn("bucket", F.xxhash64("place", F.size("embedding"), "cell"))

    def verify(batches):
        for table, task in whole_tasks(batches, least_rows=5000):
            first, copies, place, side = (table.column(c).to_numpy() for c in ("first", "copies", "place", "side"))
            starts = np.flatnonzero(np.concatenate([[True], np.diff(task) != 0]))
            for low, high in zip(starts, np.append(starts[1:], len(task))):
                if high - low < 2:
                    continue
                read = lambda c: np.stack(table.column(c).slice(low, high - low).to_numpy())
                x, cells = unit(read("embedding").astype(np.float64)), read("cells")
                a, b = colliding(x, cosine)
                met_before = (cells[a] == cells[b]).argmax(axis=1) < place[low]
                once = ~met_before & ((side[low:high][a] == 0) | (side[low:high][a] != side[low:high][b]))
                a, b = a[once], b[once]
                near = np.einsum("ij,ij->i", x[a], x[b]) >= cosine
                a, b = a[near], b[near]
                links = np.bincount(a, copies[low:high][b], high - low) + np.bincount(b, copies[low:high][a], high - low)
                member, root = spanning_links(a, b, high - low)
                linked = np.flatnonzero(links)
                ids = first[low:high]
                yield pa.RecordBatch.from_pydict(
                    {
                        "a": pa.array(np.concatenate([ids[linked], ids[member]])),
                        "b": pa.array([None] * len(linked) + ids[root].tolist(), pa.int64()),
                        "links": pa.array(np.concatenate([links[linked], np.zeros(len(member))]).astype(np.int64)),
                    }
                )

    found = cut_lineage(by_task(deal_buckets(dealt, "first", max_rows)).mapInArrow(verify, "a long, b long, links long"))
    links = found.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    components = connected_components(found.select("a", "b")).withColumnRenamed("node", "first")
    facts = classes.join(links, "first", "left").join(components, "first", "left")
    own = facts.select("embedding", "first", "copies", "links", "component")
    return rows.join(own.filter(usable), "embedding", "left").select(
        "vec_id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("component", "first", "vec_id").alias("component_id"),
    )
