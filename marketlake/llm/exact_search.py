"""Exact top-k search by inner product, one term at a time.

Vectors are sparse rows of integer weights; a term is a dimension. Queries and candidates are
dealt to the cells of a grid, each of bounded size. A cell keeps postings per term, adds every
query weight times the term's postings to a dense array of scores, and selects its best
candidates; the cells' selections are then merged per query. All candidates get their exact
score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.staging import RunFolder, read_table

CELL_CANDIDATES, CELL_QUERIES = 4096, 2048
#: Queries scored together; their score array stays small.
SCORED_QUERIES = 64


def integer_weights(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component; NULL for a vector with a missing or non-finite one."""
    finite = F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf"))
    )
    return F.when(vector.isNotNull() & finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of weights as rows; shorter ones lack the last terms."""
    lists = column.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    rows = np.zeros((len(lists), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return rows


def term_scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of all rows, accumulated over the terms' postings.

    A term's postings are added whole to every query that has any weight; zeros add nothing.
    """
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * queries.shape[1]
    kind = np.int32 if bound < 2**31 else np.int64
    scores = np.zeros((len(queries), len(candidates)), kind)
    added = np.empty_like(scores)
    wanted, postings = queries.T.astype(kind), candidates.T.astype(kind)
    for weights, posting in zip(wanted, postings):
        if weights.any():
            scores += np.multiply(weights[:, None], posting, out=added)
    return scores


def _best(top: int):
    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        names = ["query_row", "query_id", "vec_id", "score"]
        found: list[list] = [[], [], [], []]
        if candidates.num_rows and queries.num_rows:
            candidates = candidates.sort_by([("vec_id", "ascending"), ("row", "ascending")])
            width = max(int(pc.max(pc.list_value_length(t["weights"])).as_py()) for t in (candidates, queries))
            own, ids = candidates["row"].to_numpy(), candidates["vec_id"].to_numpy()
            asked, query_ids = queries["row"].to_numpy(), queries["vec_id"].to_numpy()
            postings, wanted = _matrix(candidates["weights"], width), _matrix(queries["weights"], width)
            for at in range(0, len(wanted), SCORED_QUERIES):
                for k, scores in enumerate(term_scores(wanted[at : at + SCORED_QUERIES], postings), at):
                    least = np.partition(scores, -top - 1)[-top - 1] if len(scores) > top + 1 else scores.min()
                    near = np.flatnonzero(scores >= least)
                    near = near[np.argsort(-scores[near].astype(np.int64), kind="stable")][: top + 1]
                    near = near[own[near] != asked[k]][:top]
                    for values, new in zip(found, (np.full(len(near), asked[k]), np.full(len(near), query_ids[k]), ids[near], scores[near])):
                        values.append(new)
        columns = [pa.array(np.concatenate(v) if v else [], pa.int64()) for v in found]
        return pa.table(columns, names=names)

    return search


def top_by_inner_product(
    vectors: DataFrame, is_query: Column, top: int = 20, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``top`` candidates of each query.

    Components become ``floor(scale * x)``. Every row but the query's own is a candidate; ties go
    to the smaller id. Rows with a NULL id, a NULL vector, or a NULL or non-finite component take
    no part; a shorter vector counts as zero in the terms it lacks. Repeated rows are rows of
    their own, so one may find the other. Ids must be integers.
    """
    folder = RunFolder(vectors.sparkSession, "exact-search")
    weighted = vectors.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).cast("long").alias("vec_id"),
        integer_weights(F.col(vector_col), scale).alias("weights"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    )
    known = folder.write(weighted.where("vec_id IS NOT NULL AND weights IS NOT NULL"), "weights")
    n, asking = known.agg(F.count("*"), F.count_if("asks")).first()
    rows, columns = -(-n // CELL_CANDIDATES) or 1, -(-asking // CELL_QUERIES) or 1

    place = F.xxhash64("row")
    across = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    candidates = known.select("row", "vec_id", "weights", F.pmod(place, F.lit(rows)).cast("int").alias("i"), across(columns).alias("j"))
    queries = known.where("asks").select(
        "row", "vec_id", "weights", across(rows).alias("i"), F.pmod(place, F.lit(columns)).cast("int").alias("j")
    )
    found = (
        candidates.groupBy("i", "j")
        .cogroup(queries.groupBy("i", "j"))
        .applyInArrow(_best(top), "query_row long, query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches in ``embeddings`` of every twentieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return top_by_inner_product(vectors, F.pmod("vec_id", F.lit(20)) == 0)
