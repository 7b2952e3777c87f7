"""Exact top-k search by inner product, term at a time.

Each task turns its vectors into postings: for every term (component) the rows that
have it and their weights.  A query walks its own non-zero terms and adds weighted
postings into a dense array of scores, one place per row; a partition selection takes
the best of them.  Vectors and queries are dealt into groups of bounded size, and each pair of
groups is searched on its own: Spark copies both to where they meet, so neither side ever
passes through the driver.  Each pair keeps the best k per query and Spark merges these short lists.

Weights are 64-bit integers.  Vectors may differ in length: a term that one side
lacks counts as zero.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TILE_ROWS = 4096
BLOCK_QUERIES = 4096
#: Pairs of groups share tasks beyond this number.
MOST_TASKS = 100_000
NONE = np.iinfo(np.int64).min


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component as integers; NULL if the vector or a component is NULL or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint")))


class Tile:
    """The postings of up to TILE_ROWS vectors, rows in the order of their ids."""

    def __init__(self, ids: np.ndarray, vectors: list[np.ndarray]):
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        lengths = np.array([len(vectors[i]) for i in order])
        rows = np.repeat(np.arange(len(ids)), lengths)
        terms = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        weights = np.concatenate([vectors[i] for i in order])
        used = weights != 0
        rows, terms, weights = rows[used], terms[used], weights[used]
        by_term = np.argsort(terms, kind="stable")
        ends = np.cumsum(np.bincount(terms)) if len(terms) else []
        self.postings = [(rows[p], weights[p]) for p in np.split(by_term, ends[:-1])] if len(terms) else []
        # Terms that nearly all rows have are added as whole columns.
        for term, (at, weight) in enumerate(self.postings):
            if 2 * len(at) > len(ids):
                column = np.zeros(len(ids), dtype=np.int64)
                column[at] = weight
                self.postings[term] = (None, column)

    def best(self, query: int, vector: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``k`` best rows but the query's own, ties to smaller ids; NONE fills what is missing."""
        scores = np.zeros(len(self.ids), dtype=np.int64)
        for term in np.flatnonzero(vector[: len(self.postings)]).tolist():
            rows, weights = self.postings[term]
            if rows is None:
                scores += vector[term] * weights
            else:
                scores[rows] += vector[term] * weights
        scores[slice(*np.searchsorted(self.ids, [query, query + 1]))] = NONE
        k = min(k, len(scores))
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above = np.flatnonzero(scores > least)
        chosen = np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])
        return scores[chosen], self.ids[chosen]


def search(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The best ``k`` rows of ``vectors`` for each of ``queries``."""
    names, asked = queries["id"].to_numpy(), arrays(queries)
    scores, ids = np.full((len(asked), k), NONE), np.zeros((len(asked), k), dtype=np.int64)
    candidates = arrays(vectors)
    for start in range(0, len(candidates), TILE_ROWS):
        tile = Tile(vectors["id"].to_numpy()[start : start + TILE_ROWS], candidates[start : start + TILE_ROWS])
        for i, (query, vector) in enumerate(zip(names, asked)):
            s, v = tile.best(query, vector, k)
            s, v = np.append(scores[i], s), np.append(ids[i], v)
            order = rank(s, v)[:k]
            scores[i], ids[i] = s[order], v[order]
    found = scores != NONE
    return pa.table({"query_id": np.repeat(names, k)[found.ravel()], "vec_id": ids[found], "score": scores[found]})


def arrays(rows: pa.Table) -> list[np.ndarray]:
    """The vectors of ``rows``, one array each."""
    column = rows["vector"].combine_chunks()
    return np.split(column.flatten().to_numpy(), np.cumsum(column.value_lengths().to_numpy())[:-1]) if len(column) else []


def dealt(rows: DataFrame, own: str, groups: int, other: str, others: int) -> DataFrame:
    """``rows`` in ``groups`` groups (column ``own``), each once for every group of the other side (column ``other``)."""
    group = F.pmod(F.xxhash64("id", "vector"), F.lit(groups)).cast("int").alias(own)
    # Columns of their own keep the two sides apart where both come from one table.
    return rows.select(F.col("id").alias("id"), F.col("vector").alias("vector"), group, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))


def rank(scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The order by falling score, then rising id."""
    return np.lexsort((ids, ~scores))


def top_matches(vectors: DataFrame, queries: DataFrame, k: int, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """For each query the ``k`` highest inner products with other ids' vectors: query_id, rank, vec_id, score.

    Both inputs have ``id`` and ``vector`` (arrays of integers); rows with a NULL in either
    take no part.  Equal scores go to smaller ids.  A query id that occurs more
    than once asks with its smallest vector; repeated candidates each count.
    """
    usable = F.col("id").isNotNull() & F.col("vector").isNotNull()
    vectors, queries = (
        df.select(F.col("id").cast("bigint"), F.col("vector").cast("array<bigint>")).where(usable) for df in (vectors, queries)
    )
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    n_queries, n_vectors = -(-queries.count() // block_queries) or 1, -(-vectors.count() // TILE_ROWS) or 1
    pair = ["tile", "block"]
    # With a stated number Spark does not merge small partitions, each of which is much work here.
    tasks = min(n_queries * n_vectors, MOST_TASKS)
    tiles = dealt(vectors, "tile", n_vectors, "block", n_queries).repartition(tasks, *pair)
    blocks = dealt(queries, "block", n_queries, "tile", n_vectors).repartition(tasks, *pair)
    found = (
        tiles.groupBy(*pair)
        .cogroup(blocks.groupBy(*pair))
        .applyInArrow(lambda v, q: search(v, q, k), "query_id bigint, vec_id bigint, score bigint")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
