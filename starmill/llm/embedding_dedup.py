"""Embedding near-duplicate detection using random-hyperplane LSH and exact cosine similarity."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.numbers import hash_uniform
from starmill.limits import partition_count
from starmill.llm.buckets import (
    build_bucket_tiles,
    cluster_by_tile,
    build_bipartite_tiles,
)
from starmill.llm.groups import find_connected_components
from starmill.llm.kernels import hyperplanes
from starmill.llm.kernels.hyperplanes import MOST_BITS, MOST_TABLES, SignHasher
from starmill.operators.joins import Lookup
from starmill.operators.shards import map_batches
from starmill.workspace import drop_staged, stage

_MIN_SIGNATURE_BITS = 8
_CROWD_PROBES, _MOST_CROWDS = 2048, 64
# Fraction of the false-negative budget reserved for the sketch comparison.
_SKETCH_MISS_RATE = 0.1
_KEY_COLUMNS = ("high", "low")
_SKETCH_SCHEMA = "node long, sketch binary, buckets array<long>"
_ENTRY_SCHEMA = "node long, bucket long, tile long, side byte"
_MATCH_SCHEMA = "node long, links long, partner long"


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.ifnull(is_finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _vector_key() -> list[Column]:
    """Return a 128-bit hash to use as a join key, which avoids shuffling the vector itself."""
    return [F.xxhash64(F.lit(name), "vector").alias(name) for name in _KEY_COLUMNS]


def _links_within_dense_clusters(members: DataFrame) -> DataFrame:
    clusters = members.groupBy("crowd").agg(
        F.sum("copies").alias("n"), F.min("node").alias("first")
    )
    with_sizes = Lookup.counted(clusters, "crowd", size="n").join(members)
    return with_sizes.selectExpr("node", "n - copies links", "first partner")


@dataclass(frozen=True)
class HyperplaneDedup:
    """Link vectors that share an LSH bucket and have cosine similarity of at least ``threshold``.

    Signature length is chosen to leave about ``bucket_rows`` unrelated vectors per bucket. The
    number of hash tables is chosen so that a pair at the threshold is found with probability
    ``recall``; more similar pairs have higher recall. Oversized buckets are split into blocks of
    about ``block_rows``. Tables hold only sketches of all sign bits; the full vector is shuffled
    to a bucket only if it has a candidate match there.

    A dense cluster of near-duplicates (the ``crowd`` column) would fill a bucket in every table, at
    quadratic cost. By the triangle inequality, vectors within half the threshold angle of a centre
    are all linked, so cluster members are just counted and compared only with nearby non-members.
    """

    threshold: float = 0.95
    recall: float = 0.999
    bucket_rows: int = 128
    block_rows: int = 1024
    seed: int = 42

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")

    def hasher(self, n_vectors: int) -> SignHasher:
        bits = min(
            MOST_BITS,
            max(_MIN_SIGNATURE_BITS, (n_vectors // self.bucket_rows).bit_length()),
        )
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** bits
        miss_rate = (1 - _SKETCH_MISS_RATE) * (1 - self.recall)
        tables = math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
        if tables > MOST_TABLES:
            raise ValueError(f"this recall needs {tables} tables; allow larger buckets")
        return SignHasher(bits, tables, self.seed)

    def max_flips(self, hasher: SignHasher) -> int:
        """Return the Hamming distance cutoff for a pair at the threshold, from the binomial tail."""
        n = hasher.tables * hasher.bits
        p = math.acos(self.threshold) / math.pi
        flips = np.arange(n + 1)
        log_binom = np.append(0, np.log(flips[:0:-1] / flips[1:]).cumsum())
        pmf = np.exp(log_binom + flips * math.log(p) + (n - flips) * math.log1p(-p))
        return n - int(
            np.searchsorted(pmf[::-1].cumsum(), _SKETCH_MISS_RATE * (1 - self.recall))
        )

    def _links(self, nodes: DataFrame, n_nodes: int) -> DataFrame:
        """Return rows of ``node``, a partial ``links`` count and one linked ``partner``.

        Pairs are aggregated within each task and never shuffled.
        """
        hasher = self.hasher(n_nodes)

        def build_entries(df: DataFrame) -> DataFrame:
            sketches = map_batches(
                df, hyperplanes.sketched, _SKETCH_SCHEMA, hasher=hasher
            )
            return sketches.select(
                "node", "sketch", F.explode("buckets").alias("bucket")
            )

        def find_candidates(df: DataFrame) -> DataFrame:
            tiles = build_bucket_tiles(df, build_entries, self.block_rows)
            settings = {"hasher": hasher, "max_flips": self.max_flips(hasher)}
            candidates = map_batches(
                tiles, hyperplanes.likely_entries, _ENTRY_SCHEMA, **settings
            )
            return cluster_by_tile(Lookup.staged(candidates, "node").join(df))

        def verify_candidates(tiles: DataFrame) -> DataFrame:
            settings = {"hasher": hasher, "threshold": self.threshold}
            return map_batches(
                tiles, hyperplanes.verified_links, _MATCH_SCHEMA, **settings
            )

        if not (centres := self._crowd_centres(nodes, n_nodes)):
            return verify_candidates(find_candidates(nodes))
        schema = ", ".join(
            [*map(" ".join, nodes.dtypes), "crowd long, visit array<long>"]
        )
        settings = {"centres": centres, "threshold": self.threshold}
        assignments = stage(
            map_batches(nodes, hyperplanes.with_crowds, schema, **settings)
        ).frame
        members = assignments.where("crowd >= 0")
        unclustered = assignments.where("crowd < 0").select(nodes.columns)
        boundary_entries = members.selectExpr(
            *nodes.columns, "crowd", "-1Y side"
        ).union(assignments.selectExpr(*nodes.columns, "explode(visit)", "1Y"))
        bucketed = boundary_entries.withColumn("bucket", F.col("crowd") * MOST_TABLES)
        boundary_links = verify_candidates(
            build_bipartite_tiles(bucketed, self.block_rows)
        )
        return (
            verify_candidates(find_candidates(unclustered))
            .union(boundary_links)
            .union(_links_within_dense_clusters(members))
        )

    def _crowd_centres(self, nodes: DataFrame, n_nodes: int) -> list[np.ndarray]:
        """Estimate the centres of dense clusters larger than one block from a sample.

        Missing a cluster affects only performance.
        """
        if n_nodes <= self.block_rows:
            return []
        sample_key = hash_uniform(self.seed, "vector")
        candidates = nodes.where(sample_key * n_nodes < 2 * _CROWD_PROBES)
        sample = candidates.orderBy(sample_key).limit(_CROWD_PROBES).toArrow()
        min_samples = max(
            3, partition_count(self.block_rows * sample.num_rows, n_nodes)
        )
        return hyperplanes.find_dense_cluster_centers(
            sample, self.threshold, min_samples, _MOST_CROWDS
        )

    def components(
        self,
        embeddings: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

        ``n_links`` counts the other rows directly linked to the row. ``component_id`` is the
        smallest id in its connected component, and rows with that id are kept. Identical vectors
        are deduplicated before the search, and cosine similarity is computed in double precision.

        Vectors that are null, empty, zero or contain a null or non-finite element are never linked,
        nor are vectors of different dimensions. Duplicate rows link to each other and get the same
        result. A row with a null id is kept only if all ids in its component are null. Other
        columns are ignored, and empty input produces empty output.
        """
        vec_id = F.col(id_column).cast("long").alias("vec_id")
        vectors = embeddings.select(vec_id, F.col(vector_column).alias("vector"))
        is_valid = _is_finite_nonzero(F.col("vector"))
        nodes, n_nodes, _ = stage(
            vectors.where(is_valid)
            .groupBy("vector")
            .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
            .select("*", *_vector_key(), F.monotonically_increasing_id().alias("node"))
        )
        links = stage(
            self._links(nodes.select("node", "copies", "vector"), n_nodes)
        ).frame
        roots = find_connected_components(links.selectExpr("node a", "partner b"))
        degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
        linked = nodes.join(degrees, "node", "left").join(roots, "node", "left")
        stat_exprs = "copies - 1 + ifnull(links, 0) n_links", "ifnull(root, node) root"
        node_stats = stage(
            linked.selectExpr(*_KEY_COLUMNS, "first_id", "copies", *stat_exprs)
        ).frame
        min_ids = node_stats.groupBy("root").agg(
            F.min("first_id").alias("component_id"), F.count("*").alias("n_classes")
        )
        component_ids = Lookup.counted(min_ids, "root", size="n_classes")
        results = Lookup.counted(
            component_ids.shuffle_join(node_stats), *_KEY_COLUMNS, size="copies"
        )
        drop_staged(nodes, links, node_stats, component_ids.frame)

        keyed = vectors.where(is_valid).select("vec_id", *_vector_key())
        assigned = (
            results.select("n_links", "component_id")
            .shuffle_join(keyed)
            .drop(*_KEY_COLUMNS)
        )
        singletons = vectors.where(~is_valid).selectExpr("vec_id", "0L", "vec_id")
        return assigned.union(singletons).selectExpr(
            "*", "vec_id <=> component_id kept"
        )
