from collections import Counter, defaultdict
from pathlib import Path

import pytest
import xxhash

from starmill.llm import queries
from starmill.llm.sharding import assign_shards, find_document, write_shards
from tests.llm.corpus import (
    as_frame,
    make_edge_case_rows,
    bag,
    generate_text,
    read_rows,
)


def document_size_bytes(text: str | None) -> int:
    return len((text or "").encode()) + 8


def reference_shards(rows: list[tuple], max_bytes: int, prefix: str = "") -> Counter:
    """Assign shards by recursively splitting on the id's hash prefix. Ids must be distinct."""
    if (
        len(rows) == 1
        or sum(document_size_bytes(text) for _, text in rows) <= max_bytes
    ):
        return Counter((doc_id, f"b{prefix}") for doc_id, _ in rows)
    rows_by_prefix = defaultdict(list)
    for row in rows:
        digest = xxhash.xxh64_intdigest(row[0].to_bytes(8, "little", signed=True), 42)
        rows_by_prefix[f"{digest:064b}"[: len(prefix) + 1]].append(row)
    return sum(
        (
            reference_shards(bucket, max_bytes, bits)
            for bits, bucket in rows_by_prefix.items()
        ),
        Counter(),
    )


def test_every_document_round_trips_through_shards(spark, corpus):
    expected = Counter(
        (doc_id, "b", document_size_bytes(text))
        for doc_id, text, _ in read_rows(corpus)
    )
    assert bag(queries.document_shards(spark, corpus)) == expected


@pytest.mark.parametrize("limits", [{}, {"broadcast_bytes": 0, "task_rows": 20}])
def test_splits_only_oversized_buckets(spark, set_limits, limits):
    set_limits(**limits)
    rows = [
        (i, generate_text(i, 4000 if i % 300 == 0 else 20)) for i in range(-300, 500)
    ]
    expected = reference_shards(rows, 20_000)
    assert len({len(shard) for _, shard in expected}) > 4
    assigned_df = assign_shards(as_frame(spark, rows), 20_000)
    assert bag(assigned_df, "document.doc_id", "shard") == expected


def test_hot_ids_use_overflow_shards_and_files_respect_size_limit(spark, tmp_path):
    null_id_rows = [(None, generate_text(i, 10 + i)) for i in range(40)]
    rows = [*make_edge_case_rows()[:-1], *null_id_rows, (7, generate_text(0, 700))]
    documents = as_frame(spark, rows)
    shards = write_shards(documents, str(tmp_path / "shards"), 3000)
    assert bag(shards.drop("shard")) == bag(documents.drop("shard"))
    sizes_by_shard = defaultdict(list)
    for row in shards.collect():
        sizes_by_shard[row.shard].append(document_size_bytes(row.text))
    assert all(
        sum(sizes) <= 3000 or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )
    assert any("-" in name for name in sizes_by_shard)
    assert len(list(Path(tmp_path).glob("shards/*/*.parquet"))) == len(sizes_by_shard)
    for doc_id in (50, None, 12, 999):
        assert find_document(shards, doc_id).count() == sum(
            row[0] == doc_id for row in rows
        )


def test_document_lookup_scans_one_file(spark, tmp_path):
    rows = [(i, generate_text(i, 20)) for i in range(200)]
    result_df = find_document(
        write_shards(as_frame(spark, rows), str(tmp_path / "shards"), 5000), 17
    )
    assert [row.text for row in result_df.collect()] == [rows[17][1]]
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 1
