"""Exact top-k search by inner product over integer vectors.

Queries and candidates are dealt into blocks, and each pair of blocks is one task of bounded size.
In it the candidates become posting lists, one for each component with its non-zero weights. The
queries go through them term by term: a term's weighted postings are added to dense arrays of
scores. The block's best candidates are then selected by partitioning, and the best of all blocks
are merged for each query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.sources.tables import load_table

BLOCK_CANDIDATES = 4096
BLOCK_QUERIES = 2048
_CHUNK = 256
_NOT_A_CANDIDATE = np.iinfo(np.int64).min


def postings(vectors: pd.Series) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """(component, rows, weights) for each component that is not zero everywhere."""
    rows = np.repeat(np.arange(len(vectors)), [len(v) for v in vectors])
    terms = np.concatenate([np.arange(len(v)) for v in vectors])
    weights = np.concatenate(list(vectors)).astype(np.int64)
    used = np.flatnonzero(weights)
    used = used[np.argsort(terms[used], kind="stable")]
    names, starts = np.unique(terms[used], return_index=True)
    return [(int(t), rows[at], weights[at]) for t, at in zip(names, np.split(used, starts[1:]))]


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores; of equal ones, those that come first."""
    allowed = np.count_nonzero(scores != _NOT_A_CANDIDATE)
    k = min(k, allowed)
    if k == 0:
        return np.array([], dtype=int)
    least = np.partition(scores, -k)[-k]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[:k - len(above)]])


def _search_block(k: int):
    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(candidates):
            candidates = candidates.sort_values("vec_id")
            ids = candidates["vec_id"].to_numpy()
            lists = postings(candidates["vector"])
            for start in range(0, len(queries), _CHUNK):
                chunk = queries.iloc[start:start + _CHUNK]
                own = dict((t, (rows, weights)) for t, rows, weights in postings(chunk["vector"]))
                scores = np.zeros((len(chunk), len(ids)), dtype=np.int64)
                for term, rows, weights in lists:
                    if term in own:
                        column = np.zeros(len(ids), dtype=np.int64)
                        column[rows] = weights
                        to, factors = own[term]
                        for i, factor in zip(to, factors):
                            scores[i] += factor * column
                for query, row in zip(chunk["vec_id"], scores):
                    row[ids == query] = _NOT_A_CANDIDATE
                    at = best(row, k)
                    found.append(pd.DataFrame({"query_id": query, "vec_id": ids[at], "score": row[at]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    return search


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query its k best partners by inner product.

    `vectors` has vec_id and vector (array<long>); every row but the query's own is a candidate, queries
    included. Equal scores go to the smaller vec_id. Of rows with the same vec_id the smallest vector
    counts. Rows where either is null, or the vector holds a null, take no part. Vectors may differ in
    length; what one lacks counts as zero. Scores are exact while they fit into 64 bits.
    """
    whole = vectors.filter(F.col("vec_id").isNotNull() & ~F.exists("vector", lambda x: x.isNull())) \
        .groupBy("vec_id").agg(F.min("vector").alias("vector"))
    queries = whole.filter(is_query)
    n_queries = queries.count() // BLOCK_QUERIES + 1
    n_candidates = whole.count() // BLOCK_CANDIDATES + 1

    def dealt(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return rows.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))).alias(other))

    blocks = ["query_block", "candidate_block"]
    left = dealt(queries, blocks[0], n_queries, blocks[1], n_candidates).groupBy(*blocks)
    right = dealt(whole, blocks[1], n_candidates, blocks[0], n_queries).groupBy(*blocks)
    found = left.cogroup(right).applyInPandas(_search_block(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_vector_search(spark: SparkSession, location: str) -> DataFrame:
    """The five nearest vectors of each one whose id is divisible by 50, on components in 256ths."""
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = load_table(spark, location, "embeddings").filter(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return top_k(vectors, F.col("vec_id") % 50 == 0)
