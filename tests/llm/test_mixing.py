from collections import Counter, defaultdict
from itertools import accumulate, cycle

import pytest
from pyspark.sql import functions as F

from starmill.llm import queries
from starmill.llm.mixing import Mixture
from starmill.llm.running import with_prefix_sums
from tests.llm.corpus import as_frame, make_edge_case_rows, bag, read_rows, split_words


def reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, targets = dict(zip(sorted_sources, cycle([5, 2, 1]))), {}
    while weights:
        size_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_targets = {
            s: 2 * sizes[s]
            for s, weight in weights.items()
            if weight * size_per_weight > 2 * sizes[s]
        }
        targets |= capped_targets or {
            source: weight * size_per_weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def test_sources_reach_targets_with_full_epochs_plus_a_partial_epoch(spark, corpus):
    rows = [
        (doc_id, source, len(split_words(text)))
        for doc_id, text, source in read_rows(corpus)
    ]
    actual = queries.source_mix(spark, corpus).collect()
    sizes = Counter()
    rows_by_source = defaultdict(list)
    assert Counter((row.doc_id, row.source, row.size) for row in actual) == Counter(
        rows
    )
    for row in actual:
        sizes[row.source] += row.size
        rows_by_source[row.source].append(row)
    for source, target in reference_targets(sizes).items():
        source_rows, epochs = rows_by_source[source], target // max(1, sizes[source])
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        for row in source_rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert (
                epochs <= row.copies <= min(2, epochs + 1)
                and row.taken == row.copies * row.size
            )


def test_mix_replicates_full_rows_as_planned_regardless_of_partitioning(
    spark, set_limits
):
    documents = as_frame(spark, make_edge_case_rows()[:-1])
    mixture = Mixture((5, 2, 1), 1.2, 3)
    planned_copies = Counter()
    for row in mixture.plan(documents).collect():
        planned_copies[row.doc_id, row.source, row.size] += row.copies
    set_limits(broadcast_bytes=0, task_rows=5)
    mixed_rows = bag(mixture.mix(documents.repartition(5)))
    assert set(mixed_rows) <= set(bag(documents))
    assert (
        Counter((r[0], r[3], len(split_words(r[1]))) for r in mixed_rows.elements())
        == planned_copies
    )


def test_mix_joins_source_cutoffs_without_shuffling_documents(spark, small, set_limits):
    set_limits(broadcast_bytes=4000)
    mixed_df = queries.MIXTURE.mix(queries.read_table(spark, small, "documents"))
    assert (
        "Exchange hashpartitioning"
        not in mixed_df._jdf.queryExecution().executedPlan().toString()
    )


def test_target_cutoff_can_fall_between_duplicate_rows(spark):
    documents = as_frame(
        spark, [(1, "a b", "x")] * 100 + [(2, "c", None), (3, "d", "unlisted")]
    )
    mixed_df = Mixture({"x": 300, None: 3}, volume=1.5).mix(documents)
    assert bag(mixed_df, "doc_id") == {(1,): 150, (2,): 3}


def test_document_sampling_is_weighted_by_quality(spark):
    documents = spark.range(40_000).selectExpr("id doc_id", "'word' text", "'x' source")
    quality = F.lit([1.0, 3.0, None, float("nan")])[F.col("doc_id").cast("int") % 4]
    plan = Mixture([1], volume=0.05).plan(documents, quality)
    sample_counts = bag(plan.where("copies = 1").selectExpr("doc_id % 4"))
    assert sample_counts.total() == 2000 and set(sample_counts) == {(0,), (1,)}
    assert 1 - sample_counts[1,] / 10_000 == pytest.approx(
        (1 - sample_counts[0,] / 10_000) ** 3, abs=0.02
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        Mixture({"a": -1})


def test_prefix_sums_accumulate_across_range_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        df = spark.range(500).repartition(4)
        actual = with_prefix_sums(
            df, ["id"], place=F.lit(1), before=F.col("id")
        ).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(actual) == list(
        zip(range(500), range(500), accumulate(range(500), initial=0))
    )
