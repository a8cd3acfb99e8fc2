import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import xxhash

from starmill.llm import queries, queries_sql
from starmill.llm.buckets import build_bucket_tiles
from starmill.llm.embedding_dedup import HyperplaneDedup
from starmill.llm.exact_dedup import DigestIndex
from starmill.llm.groups import find_connected_components
from starmill.llm.kernels import fingerprints, golay, links
from starmill.llm.simhash import SimHash
from tests.llm.corpus import (
    as_frame,
    make_edge_case_rows,
    bag,
    generate_text,
    find_component_min_ids,
    find_component_roots,
    read_rows,
    split_words,
)
from tests.support import assert_results_equal


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_exact_duplicates_match_reference_sql(spark, corpus):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus}/documents.parquet").create_view("documents")
        expected = connection.sql(queries_sql.EXACT_DUPLICATES).to_arrow_table()
    assert_results_equal(queries.exact_duplicates(spark, corpus), expected)


def test_index_deduplicates_across_batches_and_is_idempotent(spark, tmp_path):
    def add_batch(batch_id: str, rows: list[tuple]) -> Counter:
        index = DigestIndex(spark, str(tmp_path / "it's an index"), buckets=3)
        return bag(
            index.add(as_frame(spark, rows), batch_id), "doc_id", "keep_id", "kept"
        )

    add_batch("monday", [(5, "a b"), (6, "c")])
    second_batch = [(1, "a\t b"), (6, "c"), (8, "d"), (7, "d"), (9, " d")]
    expected = Counter(
        [(1, 5, False), (6, 6, False), (7, 7, True), (8, 7, False), (9, 9, True)]
    )
    assert (
        add_batch("tuesday", second_batch)
        == add_batch("tuesday", second_batch)
        == expected
    )
    assert spark.read.parquet(str(tmp_path / "it's an index" / "digests")).count() == 4


def test_index_is_sorted_and_not_shuffled_in_sort_merge_join(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    result_df = index.add(as_frame(spark, make_edge_case_rows()), "all")
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))
    bucket_tables = [
        spark.read.parquet(str(path)).toArrow()
        for path in tmp_path.glob("digests/*.parquet")
    ]
    assert len(bucket_tables) == 3 and all(
        table == table.sort_by("digest") for table in bucket_tables
    )
    with index.as_table() as table:
        plan = get_executed_plan(
            index.unseen(spark.range(9).selectExpr("unhex(id) digest"), table)
        )
    assert re.search("SortMergeJoin.*LeftAnti", plan) and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("limits", [{}, {"broadcast_bytes": 0, "task_rows": 5}])
def test_keep_new_returns_one_full_row_per_distinct_text(
    spark, tmp_path, set_limits, limits
):
    set_limits(**limits)
    documents = as_frame(spark, make_edge_case_rows())
    first_row_by_text = {}
    for row in sorted(
        documents.collect(), key=lambda row: (row.doc_id is None, row.doc_id or 0)
    ):
        first_row_by_text.setdefault(
            re.sub(r"[\x20\x09-\x0D]+", " ", row.text or ""), tuple(row)
        )
    deduped_df = DigestIndex(spark, str(tmp_path)).keep_new(documents, "all")
    assert deduped_df.dtypes == documents.dtypes and bag(deduped_df) == Counter(
        first_row_by_text.values()
    )


def reference_simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    )
    bit_strings = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    return sum(
        (2 * bits.count("1") > len(bits)) << 63 - i
        for i, bits in enumerate(zip(*bit_strings))
    )


def find_pairs_within_hamming_distance(
    hashes: list[int], max_distance: int
) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(hashes), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_simhash_components_match_brute_force(spark, corpus):
    rows = read_rows(corpus)
    ids = [row[0] for row in rows]
    hashes = [reference_simhash(row[1]) for row in rows]
    pairs = find_pairs_within_hamming_distance(hashes, 4)
    actual = queries.near_duplicate_texts(spark, corpus).collect()
    hex_hashes = (f"{value:016x}" for value in hashes)
    assert Counter(row[:3] for row in actual) == Counter(
        zip(ids, hex_hashes, find_component_min_ids(ids, pairs))
    )
    assert sum(row.kept for row in actual) == len(
        set(find_component_roots(len(ids), pairs))
    )
    assert all(row.doc_id == row.component_id for row in actual if row.kept)


def test_keeps_one_full_row_per_near_duplicate_group(spark):
    near_duplicates = [
        (200 + i, f"{generate_text(7, 3000)} ending {i}", "a") for i in range(10)
    ]
    rows = make_edge_case_rows()[:-1] + near_duplicates
    pairs = find_pairs_within_hamming_distance(
        [reference_simhash(row[1]) for row in rows], 4
    )
    component_ids = find_component_min_ids([row[0] for row in rows], pairs)
    documents = as_frame(spark, rows)
    deduped_rows = bag(SimHash().keep_one_per_group(documents))
    assert deduped_rows <= bag(documents) and component_ids[-10:] == [200] * 10
    roots = set(find_component_roots(len(rows), pairs))
    assert Counter(row[0] for row in deduped_rows.elements()) == Counter(
        component_ids[root] for root in roots
    )


def test_golay_indexes_identify_codewords_within_hamming_distance_four():
    messages = np.arange(4096) << 11
    codewords = messages | golay.compute_syndromes(messages)
    assert np.bitwise_count(codewords[1:]).min() == 7
    words = np.random.default_rng(0).integers(0, 1 << 23, 500)
    expected = np.nonzero(np.bitwise_count(words[:, None] ^ codewords) <= 4)
    assert sorted(zip(*golay.find_nearby_codeword_indexes(words))) == sorted(
        zip(*expected)
    )


@pytest.mark.parametrize("distance", [4, 5, 8])
def test_fingerprints_within_hamming_distance_always_share_a_key(distance):
    rng = np.random.default_rng(distance)
    if distance == 4:
        bit_positions = np.array(list(combinations(range(64), 4)))
    else:
        bit_positions = rng.integers(0, 64, (50_000, distance))
    hashes = rng.integers(-(2**63), 2**63, len(bit_positions))
    flipped_hashes = hashes ^ np.bitwise_or.reduce(1 << bit_positions, axis=1)
    is_matched = np.zeros(len(hashes), bool)
    for tables in zip(
        *(fingerprints.golay_keys(v, distance) for v in (hashes, flipped_hashes))
    ):
        original_keys, flipped_keys = (
            keys << 20 | row_indexes for row_indexes, keys in tables
        )
        is_matched[
            np.intersect1d(original_keys, flipped_keys, assume_unique=True)
            & (1 << 20) - 1
        ] = True
    assert is_matched.all()


def test_hot_buckets_preserve_connected_components(spark):
    rng, hashes = random.Random(1), set()
    for cluster_size in (400, 100, *[3] * 50):
        centre = rng.getrandbits(64)
        hashes |= {
            centre ^ sum(1 << b for b in rng.sample(range(64), 3))
            for _ in range(cluster_size)
        }
    hashes = sorted(value - 2**63 for value in hashes)
    nodes = spark.createDataFrame(pa.table({"node": hashes}))
    roots = find_component_roots(
        len(hashes), find_pairs_within_hamming_distance(hashes, 4)
    )
    expected = {hashes[i]: hashes[root] for i, root in enumerate(roots) if i != root}
    assert (
        dict(find_connected_components(SimHash(block_rows=40).links(nodes)).collect())
        == expected
    )


def test_hot_bucket_tiles_are_bounded_and_cover_each_pair_once(spark):
    nodes = spark.range(900).toDF("node")
    tiles = defaultdict(list)
    tiled_df = build_bucket_tiles(
        nodes, lambda df: df.selectExpr("node", "greatest(node, 299) bucket"), 50
    )
    for row in tiled_df.collect():
        tiles[row.bucket, row.tile].append((row.node, row.side))
    pairs = (pair for rows in tiles.values() for pair in combinations(sorted(rows), 2))
    candidate_pairs = [
        (a, b) for (a, side_a), (b, side_b) in pairs if side_a + side_b == 0
    ]
    assert sorted(candidate_pairs) == list(combinations(range(300), 2))
    assert max(map(len, tiles.values())) < 150


def test_spanning_edges_preserve_connected_components(monkeypatch):
    monkeypatch.setattr(links, "_PENDING_LINKS", 50)
    edge_batches = np.random.default_rng(0).integers(0, 400, (30, 2, 10))
    spanning_edges = [
        edge
        for batch in links.build_spanning_edges(edge_batches)
        for edge in zip(batch["a"], batch["b"])
    ]
    all_edges = [edge for batch in edge_batches for edge in zip(*batch)]
    assert find_component_roots(400, spanning_edges) == find_component_roots(
        400, all_edges
    )


def test_finds_connected_components_in_path_and_star_graphs(spark, set_limits):
    set_limits(task_rows=20)
    shuffled_nodes = random.Random(0).sample(range(60, 120), 60)
    edges = [(i, i + 1) for i in range(59)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(199, i) for i in range(120, 199)] + [(200, 200)] + edges[:5]
    roots = find_connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = [
        (i, root)
        for i, root in enumerate(find_component_roots(201, edges))
        if i != root
    ]
    assert bag(roots) == Counter(expected)


def reference_components(rows: list[tuple]) -> Counter:
    unit_vectors = {}
    for i, (_, vector) in enumerate(rows):
        values = np.array(vector or [0], float)
        if np.isfinite(values).all() and values.any():
            values /= np.abs(values).max()
            unit_vectors[i] = values / np.linalg.norm(values)
    pairs = combinations(unit_vectors.items(), 2)
    edges = [(i, j) for (i, a), (j, b) in pairs if len(a) == len(b) and a @ b >= 0.95]
    degrees = Counter(i for edge in edges for i in edge)
    ids = [row[0] for row in rows]
    min_ids = enumerate(find_component_min_ids(ids, edges))
    return Counter(
        (ids[i], degrees[i], min_id, ids[i] == min_id) for i, min_id in min_ids
    )


def test_embedding_components_match_brute_force(spark, medium):
    rows = read_rows(medium, "embeddings", "vec_id", "embedding")
    assert bag(
        queries.near_duplicate_embeddings(spark, medium)
    ) == reference_components(rows)


@pytest.mark.parametrize("block_rows", [40, 1000], ids=["with crowds", "hashing alone"])
def test_clusters_chains_and_edge_case_vectors_match_brute_force(
    spark, set_limits, block_rows
):
    set_limits(task_rows=50)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((150, 16))
    tight_cluster = centres[0] + 0.03 * rng.standard_normal((150, 16))
    tight_cluster[:60] += 0.3 * centres[1]
    loose_cluster = centres[0] + 0.22 * rng.standard_normal((150, 16))
    chain = [
        np.cos(a) * centres[1] + np.sin(a) * centres[2] for a in np.arange(0, 1.5, 0.1)
    ]
    scaled = [1e-200 * centres[3], 1e200 * centres[3], -centres[3], *[centres[4]] * 100]
    vectors = [
        v.tolist()
        for v in (
            *centres,
            *tight_cluster,
            *loose_cluster,
            *chain,
            *scaled,
            *tight_cluster[:5],
        )
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 16,
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [1.0, 2.0],
        [1.0, 2.1],
    ]
    rows = list(zip(rng.permutation(1000).tolist(), vectors + edge_cases + edge_cases))
    rows += [
        rows[5],
        (None, vectors[6]),
        (None, [3.0]),
        (None, None),
        (rows[7][0], vectors[8]),
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    conflicting_columns_df = df.selectExpr("*", "1 vector", "2 node", "3 n_links")
    actual = HyperplaneDedup(recall=1 - 1e-9, block_rows=block_rows).components(
        conflicting_columns_df
    )
    assert bag(actual) == reference_components(rows)


def test_counts_edges_in_large_near_duplicate_cluster_without_pairwise_comparison(
    spark,
):
    embedding_expr = "transform(sequence(1, 8), i -> 1 + pmod(xxhash64(id, i), 1000) / 1e4) embedding"
    actual = HyperplaneDedup().components(
        spark.range(200_000).selectExpr("id vec_id", embedding_expr)
    )
    assert actual.groupBy("n_links", "component_id").count().collect() == [
        (199_999, 0, 200_000)
    ]


def test_embedding_dedup_returns_no_rows_for_empty_input(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert HyperplaneDedup().components(df).collect() == []


@pytest.mark.parametrize("n_vectors", [10**3, 10**7, 10**10])
def test_lsh_tables_maintain_recall_at_threshold_for_any_corpus_size(n_vectors):
    rng = np.random.default_rng(0)
    hasher = HyperplaneDedup().hasher(n_vectors)
    orthonormal_bases = np.linalg.qr(rng.standard_normal((2000, 64, 2))).Q
    left = orthonormal_bases @ [1, 0]
    right = orthonormal_bases @ [0.95, (1 - 0.95**2) ** 0.5]
    signs = hasher.signs(left), hasher.signs(right)
    shares_bucket = np.equal(*map(hasher.signatures, signs)).any(axis=1)
    flips = np.not_equal(*signs).sum(axis=1)
    max_flips = HyperplaneDedup().max_flips(hasher)
    assert (shares_bucket & (flips <= max_flips)).mean() >= 0.995 and max_flips < signs[
        0
    ].shape[1] / 4
