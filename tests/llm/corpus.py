"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row content id document each extra copies kept digest node root score label size key "
    "shard slot address bucket n_bytes ids offset length rank before _key _salt _range"
).split()
_SYLLABLES = "ba ko mi tu re sa lo ni ve du ché ß 語".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 8 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[tuple]:
    """Build ``(doc_id, text, source)`` rows with nulls, duplicate texts and ids, and a very long text."""
    regular_rows = [
        (10 + i, generate_text(i, 20 + 7 * i), "abc"[i % 3]) for i in range(30)
    ]
    return [
        *regular_rows,
        *[(50, generate_text(100, 40), "a")] * 20,
        (49, regular_rows[3][1].replace(" ", " \t\r\n"), "b"),
        (5, regular_rows[4][1], None),
        (51, generate_text(101, 30), "é"),
        (51, generate_text(102, 30), "é"),
        (None, generate_text(103, 30), "a"),
        (None, generate_text(103, 30), "a"),
        (None, generate_text(104, 30), None),
        (None, regular_rows[5][1], "c"),
        (0, generate_text(104, 30), "c"),
        (52, None, "a"),
        (53, "", "only empty"),
        (54, " \n", "Z"),
        (-(2**63), "One Two", "b"),
        (2**63 - 1, generate_text(105, 40_000), "a"),
    ]


def as_table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the standard columns, plus extras to test name collisions."""
    ids, texts, sources = ([(*row, None)[i] for row in rows] for i in range(3))
    standard_columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "source": pa.array(sources, pa.string()),
    }
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string())
        for name in [*CONFLICTING_COLUMN_NAMES, "a.b c"]
    }
    return pa.table(standard_columns | extra_columns)


def as_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(as_table(rows)).coalesce(3)


def write_corpus(corpus_dir: Path, rows: list[tuple], labels: list[tuple] = ()) -> str:
    """Write the ``documents`` and ``labels`` tables. Labels are ``(doc_id, quality, toxic)`` tuples."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    labels_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in labels], schema
    )
    pq.write_table(as_table(rows), corpus_dir / "documents.parquet")
    pq.write_table(labels_table, corpus_dir / "labels.parquet")
    return str(corpus_dir)


def read_rows(corpus_dir: str, table: str = "documents", *columns: str) -> list[tuple]:
    column_names = list(columns or ("doc_id", "text", "source"))
    rows = pq.read_table(
        Path(corpus_dir, f"{table}.parquet"), columns=column_names
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def bag(frame: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, frame.select(*columns or "*").collect()))


def find_component_roots(n_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    """Return the smallest node in each node's connected component, using union-find."""
    parents = list(range(n_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parents[high] = low
    return list(map(find_root, range(n_nodes)))


def find_component_min_ids(
    ids: list[int | None], edges: list[tuple[int, int]]
) -> list[int | None]:
    roots = find_component_roots(len(ids), edges)
    id_root_pairs = sorted(
        ((i, root) for i, root in zip(ids, roots) if i is not None), reverse=True
    )
    min_id_by_root = {root: i for i, root in id_root_pairs}
    return [min_id_by_root.get(root) for root in roots]
