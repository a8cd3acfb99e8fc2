"""Top-k search among movies, laid out as shards of queries against blocks of movies.

A task sees one shard and one block, both of bounded size, and passes on only the best k per query.
Neither table is collected or broadcast, and no table of all pairs is ever formed.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.numbers import rounded_sort_key, explode_range, hash_bucket
from starmill.kernels.search import SearchParams, highest_products
from starmill.limits import Limits, partition_count, shard_count
from starmill.operators.joins import Lookup
from starmill.operators.shards import Kernel, cogroup_shards

# All movies are replicated to every shard, so a shard needs this many queries to justify the cost.
_MIN_SHARD_QUERIES = 2000

_MATCHES_SCHEMA = "id long, matches array<struct<movie_id: long, score: double>>"


@dataclass(frozen=True)
class SearchGrid:
    query_shards: int
    movie_blocks: int

    @classmethod
    def of(
        cls, spark: SparkSession, n_queries: int, n_movies: int, n_exclusions: int = 0
    ) -> SearchGrid:
        limits = Limits.of(spark)
        n_shards = shard_count(
            spark, n_queries, _MIN_SHARD_QUERIES, limits.search_vectors
        )
        n_shards = max(n_shards, partition_count(n_exclusions, limits.shard_rows))
        return cls(n_shards, partition_count(n_movies, limits.search_vectors))

    def place(
        self, frame: DataFrame, query: str | None = None, movie: str | None = None
    ) -> DataFrame:
        """Add a ``shard`` column by hashing the ``query`` and ``movie`` key columns.

        Rows are replicated to all query shards if ``query`` is omitted, and to all movie blocks if
        ``movie`` is omitted.
        """

        def bucket_index(key: str | None, n_buckets: int) -> Column:
            return hash_bucket(key, n_buckets) if key else explode_range(n_buckets)

        bucketed = frame.withColumn(
            "_shard", bucket_index(query, self.query_shards)
        ).withColumn("_block", bucket_index(movie, self.movie_blocks))
        shard = F.col("_shard") * self.movie_blocks + F.col("_block")
        return bucketed.select(*frame.columns, shard.alias("shard"))

    def run(
        self,
        sharded_queries: DataFrame,
        movies: DataFrame,
        kernel: Kernel,
        schema: str,
        **kwargs: Any,
    ) -> DataFrame:
        """Apply ``kernel(queries, movies)`` to every pair of query shard and movie block."""
        blocks = self.place(movies, movie="movie_id")
        n_shards = self.query_shards * self.movie_blocks
        return cogroup_shards(
            sharded_queries, blocks, n_shards, kernel, schema, **kwargs
        )


def top_k_by_dot_product(
    queries: Lookup,
    movies: Lookup,
    rank: int,
    params: SearchParams,
    excluded: Lookup | None = None,
) -> DataFrame:
    """Return each query's ``id`` and ``matches``, the k movies with the highest dot product.

    Both tables need a ``features`` column. Matches are (``movie_id``, ``score``) structs sorted by
    descending score, with ties broken by lowest id. ``excluded`` holds distinct (query, movie)
    pairs to omit from the results.
    """
    n_exclusions = excluded.n_rows if excluded else 0
    grid = SearchGrid.of(
        queries.frame.sparkSession, queries.n_rows, movies.n_rows, n_exclusions
    )
    vectors = queries.select("features").frame.toDF("id", "features")
    sharded = grid.place(
        vectors.withColumn("barred_id", F.lit(None).cast("long")), query="id"
    )
    if n_exclusions:
        # Use empty arrays: Arrow writes consecutive null lists much more slowly than empty ones.
        exclusions = excluded.frame.toDF("id", "barred_id").withColumn(
            "features", F.array()
        )
        sharded = sharded.unionByName(
            grid.place(exclusions, query="id", movie="barred_id")
        )
    # A miss in any block can affect the merged result, so divide the allowed miss rate among blocks.
    params = params._replace(hit_share=1 - (1 - params.hit_share) / grid.movie_blocks)
    candidates = movies.select("features").frame
    matches = grid.run(
        sharded, candidates, highest_products, _MATCHES_SCHEMA, rank=rank, wanted=params
    )
    return (
        matches
        if grid.movie_blocks == 1
        else merge_matches(matches, params.k, params.decimals)
    )


def merge_matches(block_matches: DataFrame, k: int, decimals: int | None) -> DataFrame:
    """Merge each query's per-block ``matches`` into its overall top ``k``."""

    def with_sort_key(match: Column) -> Column:
        sort_key = (
            match["score"]
            if decimals is None
            else rounded_sort_key(match["score"], decimals)
        )
        return F.struct((-sort_key).alias("order"), match.alias("match"))

    ordered = F.sort_array(
        F.transform(F.flatten(F.collect_list("matches")), with_sort_key)
    )
    query_keys = [name for name in block_matches.columns if name != "matches"]
    return block_matches.groupBy(query_keys).agg(
        F.slice(ordered, 1, k)["match"].alias("matches")
    )


def explode_with_rank(ranked_lists: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode (id, array) rows into the id, a 1-based rank ``place`` and each element's fields."""
    id_col, array_col = ranked_lists.columns
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return ranked_lists.select(id_col, explode(array_col)).select(
        id_col, (F.col("pos") + 1).alias("place"), "col.*"
    )
