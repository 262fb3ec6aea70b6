"""Near-duplicate vectors by product quantisation.

Vectors lie in inverted lists by their nearest coarse centre. What is left after
taking the centre away is coded by the nearest of a few sub-vectors in each
subspace. A vector is compared with the codes in all lists that may hold a
neighbour: the table of its products with the sub-vectors gives an estimate for
each code, and the known error of the code bounds how wrong that can be. Pairs
that may reach the wanted cosine are then compared exactly.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.graph import components
from wattline.llm.subwords import list_array
from wattline.llm.tables import read_table, stored

MIN_COSINE = 0.9
# The index is fitted on so many vectors at most; it then holds all.
SAMPLE = 50_000
SUBSPACES, CODES = 8, 64
# A neighbour differs from its vector in some direction. A list is looked into if this share of the
# difference, pointing at the list's centre, would be enough to lie in it. With 1, none is ever missed.
PROBE_SHARE = 0.5
# Vectors of a list that are compared at once, on either side.
_GROUP_ROWS = 2048


def _centres(points: np.ndarray, k: int, seed: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``k`` clusters of the points (Lloyd's algorithm)."""
    rng = np.random.default_rng(seed)
    centres = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        near = _nearest(points, centres)
        order = np.argsort(near, kind="stable")
        full, first = np.unique(near[order], return_index=True)
        centres[full] = np.add.reduceat(points[order], first) / np.diff(np.append(first, len(order)))[:, None]
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half = (centres**2).sum(1) / 2
    return np.concatenate([(p @ centres.T - half).argmax(1) for p in np.array_split(points, len(points) // 4096 + 1)])


@dataclass
class Index:
    """Coarse centres, and the sub-vectors of each subspace."""

    centres: np.ndarray
    books: list[np.ndarray]

    @classmethod
    def fit(cls, points: np.ndarray, lists: int) -> Index:
        centres = _centres(points, lists, 0)
        rest = points - centres[_nearest(points, centres)]
        return cls(centres, [_centres(part, CODES, i + 1) for i, part in enumerate(cls.parts(rest))])

    @staticmethod
    def parts(points: np.ndarray) -> list[np.ndarray]:
        return [p for p in np.array_split(points, SUBSPACES, axis=1) if p.shape[1]]

    def encode(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and length of the coding error of each point."""
        cell = _nearest(points, self.centres)
        parts = self.parts(points - self.centres[cell])
        codes = np.stack([_nearest(p, b) for p, b in zip(parts, self.books)], 1).astype(np.uint8)
        error = sum(((p - b[c]) ** 2).sum(1) for p, b, c in zip(parts, self.books, codes.T))
        return cell, codes, np.sqrt(error)

    def probes(self, points: np.ndarray, cell: np.ndarray, min_cosine: float) -> list[np.ndarray]:
        """The lists that a neighbour of each point may lie in, given how far apart neighbours can be."""
        reach = 2 * PROBE_SHARE * np.sqrt(2 - 2 * min_cosine)
        squares = (self.centres**2).sum(1)
        away = squares - 2 * points @ self.centres.T
        away -= away[np.arange(len(points)), cell][:, None]
        apart = np.sqrt(np.maximum(0, squares[cell][:, None] + squares - 2 * self.centres[cell] @ self.centres.T))
        return [np.flatnonzero(row).astype(np.int32) for row in away <= reach * apart + 1e-9]

    def estimate(self, points: np.ndarray, cell: int, codes: np.ndarray) -> np.ndarray:
        """Products of each point with each coded vector of a list, by table lookup."""
        total = np.repeat((points @ self.centres[cell])[:, None], len(codes), 1)
        for part, book, code in zip(self.parts(points), self.books, codes.T):
            total += (part @ book.T)[:, code]
        return total


def _matrix(column: pa.Array) -> np.ndarray:
    """Arrow lists of equal length as rows of a matrix, scaled to length 1."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    return values / np.sqrt((values**2).sum(1, keepdims=True))


def _roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked node with the smallest one it reaches over the links (a, b)."""
    nodes, place = np.unique(np.concatenate((a, b)), return_inverse=True)
    i, j = place[: len(a)], place[len(a) :]
    root = np.arange(len(nodes))
    while True:
        new = root.copy()
        low = np.minimum(root[i], root[j])
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == root).all():
            return nodes, nodes[root]
        root = new


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", min_cosine: float = MIN_COSINE) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    ``n_links`` counts the other rows with a cosine of ``min_cosine`` or more.
    ``component_id`` is the smallest key reachable over such links. Vectors that are
    null, zero, or hold null or non-finite numbers link with nothing, and vectors of
    different lengths don't link with each other; each length has its own index.
    Equal vectors are indexed once and counted as often as they occur. Other
    columns are ignored.
    """
    usable = F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector"))
    good = rows.where(F.coalesce(usable, F.lit(False)))
    once = stored(good.groupBy("vector").agg(F.min("key").alias("id"), F.count("*").alias("n")), "distinct_vectors")
    sizes = once.groupBy(F.size("vector").alias("size")).count().collect()
    found = [_links_of_length(once.where(F.size("vector") == r["size"]), r["count"], min_cosine) for r in sizes if r["count"] > 1]
    if found:
        found = functools.reduce(DataFrame.union, found)
        links = found.groupBy("id").agg(F.sum("links").alias("links"))
        groups = components(found.where("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b")))
        once = once.join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
    else:
        once = once.withColumns({"links": F.lit(0), "component": F.col("id")})
    named = once.select("vector", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    joined = good.join(named, "vector").select("key", "n_links", "component_id")
    return joined.union(alone).select(F.col("key").alias(key), "n_links", "component_id", F.coalesce(F.col("key") == F.col("component_id"), F.lit(True)).alias("kept"))


def _links_of_length(once: DataFrame, count: int, min_cosine: float) -> DataFrame:
    """Links between ``count`` different vectors of one length: ``id``, ``links`` and a smaller ``root`` that it reaches, in parts to be added up."""
    sample = once.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()
    index = Index.fit(_matrix(sample["vector"]), int(np.clip(2 * count**0.5, 1, 4096)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 2048):
                batch = whole.slice(at, 2048)
                points = _matrix(batch.column("vector"))
                cell, codes, error = index.encode(points)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("n"), batch.column("vector"), pa.array(cell.astype(np.int32)), pa.array([c.tobytes() for c in codes]),
                     pa.array(error), list_array(index.probes(points, cell, min_cosine))], names=coded_names)

    coded_names = ["id", "n", "vector", "cell", "code", "error", "probes"]
    kind = once.schema["vector"].dataType.simpleString()
    coded = once.select("id", "n", "vector").mapInArrow(encode, f"id long, n long, vector {kind}, cell int, code binary, error double, probes array<int>")
    coded = stored(coded, "coded_vectors")
    queries = coded.select("id", "vector", F.explode("probes").alias("cell"))

    # Large lists are compared in blocks: every block of members with every block of queries.
    def blocks(found: DataFrame) -> Column:
        counts = {r["cell"]: r["count"] for r in found.groupBy("cell").count().collect()}
        return F.element_at(F.array(*[F.lit(counts.get(c, 0) // _GROUP_ROWS + 1) for c in range(len(index.centres))]), F.col("cell") + 1)

    m, q = blocks(coded), blocks(queries)
    own = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    members = coded.select("cell", own(m).alias("m"), every(q).alias("q"), "id", "n", "vector", "code", "error")
    asking = queries.select("cell", own(q).alias("q"), every(m).alias("m"), "id", "vector")

    def compare(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        out = {"id": np.empty(0, np.int64), "links": np.empty(0, np.int64), "root": np.empty(0, np.int64)}
        if len(left) and len(right):
            x, y = _matrix(left["vector"]), _matrix(right["vector"])
            ids, others, n = left["id"].to_numpy(), right["id"].to_numpy(), right["n"].to_numpy()
            codes = np.frombuffer(b"".join(right["code"].to_pylist()), np.uint8).reshape(len(y), -1)
            may = index.estimate(x, key[0].as_py(), codes) + right["error"].to_numpy() >= min_cosine - 1e-9
            i, j = np.nonzero(may & (ids[:, None] != others))
            exact = [np.einsum("ij,ij->i", x[i[at : at + 65536]], y[j[at : at + 65536]]) for at in range(0, len(i), 65536)]
            linked = np.concatenate(exact) >= min_cosine if exact else np.zeros(0, bool)
            i, j = i[linked], j[linked]
            nodes, roots = _roots(ids[i], others[j])
            links = np.bincount(i, n[j], len(ids)).astype(np.int64)
            some = links > 0
            out = {"id": np.concatenate((ids[some], nodes)), "links": np.concatenate((links[some], np.zeros(len(nodes), np.int64))), "root": np.concatenate((ids[some], roots))}
        return pa.table(out)

    by = ["cell", "m", "q"]
    found = asking.groupBy(*by).cogroup(members.groupBy(*by)).applyInArrow(compare, "id long, links long, root long")
    return stored(found, "vector_links")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates of every embedding, and whether it stays as the one of its group."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
