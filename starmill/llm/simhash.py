"""Near-duplicate detection using SimHash fingerprints and Golay code bucketing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm.buckets import build_bucket_tiles
from starmill.llm.documents import (
    content_hash,
    doc_id,
    filter_documents,
    row_number,
    text,
)
from starmill.llm.groups import find_connected_components, select_canonical_rows
from starmill.llm.kernels import fingerprints
from starmill.operators.joins import Lookup
from starmill.operators.shards import map_batches
from starmill.workspace import drop_staged, stage

_MAX_HAMMING_DISTANCE = 8


@dataclass(frozen=True)
class SimHash:
    """Matches texts whose 64-bit fingerprints are within Hamming distance ``max_distance``.

    A fingerprint is the bitwise majority of the XXH64 hashes, seeded with ``seed``, of all shingles
    of ``shingle_words`` words after ASCII lowercasing. ``block_rows`` is the block size used to
    split a bucket.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    block_rows: int = 8192

    def __post_init__(self) -> None:
        if (
            not 0 <= self.max_distance <= _MAX_HAMMING_DISTANCE
            or self.shingle_words < 1
        ):
            raise ValueError("max_distance must be 0 to 8, and shingle_words positive")

    def links(self, nodes: DataFrame) -> DataFrame:
        """Return edges (``a``, ``b``) connecting matches among distinct fingerprints in ``node``.

        There are no false negatives, as matching fingerprints always share a Golay key. Candidates
        are joined on that key and verified, and each task emits a spanning forest instead of all
        pairs.
        """
        kernel_args = {"max_distance": self.max_distance}

        def assign_buckets(df: DataFrame) -> DataFrame:
            return map_batches(
                df, fingerprints.keyed, "bucket long, node long", **kernel_args
            )

        tiles = build_bucket_tiles(nodes, assign_buckets, self.block_rows)
        return map_batches(
            tiles, fingerprints.verified_links, "a long, b long", **kernel_args
        )

    def components(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``fingerprint`` and its connected component of near-duplicates.

        ``component_id`` is the component's smallest ``doc_id``, and that row is flagged ``kept``.
        The result also has ``group_size`` and ``content``. Fingerprints are deduplicated before
        the search.

        A text shorter than a shingle is treated as one shingle. Null text and text with no words
        get fingerprint 0, which is matched like any other. A row with a null id is kept only if all
        ids in its component are null. Exactly one of a set of duplicate rows is kept, and sharing
        an id does not make rows match. Other columns are ignored, and empty input returns no rows.
        """
        hashed = map_batches(
            documents.select(doc_id(), content_hash(), text()),
            fingerprints.with_fingerprints,
            "doc_id long, content long, fingerprint long",
            shingle_words=self.shingle_words,
            seed=self.seed,
        )
        rows = stage(hashed.select("*", row_number())).frame
        nodes = stage(rows.groupBy(F.col("fingerprint").alias("node")).count()).frame
        node_roots = nodes.join(
            find_connected_components(self.links(nodes.select("node"))), "node", "left"
        )
        root_lookup = Lookup.counted(
            node_roots.selectExpr(
                "node fingerprint", "ifnull(root, node) root", "count"
            ),
            "fingerprint",
            size="count",
        )
        members = stage(root_lookup.select("root").shuffle_join(rows)).frame
        drop_staged(rows, nodes, root_lookup.frame)
        groups = Lookup.counted(
            select_canonical_rows(members, "root"), "root", size="group_size"
        )
        return groups.shuffle_join(members).selectExpr(
            "doc_id",
            "fingerprint",
            "first_id component_id",
            "group_size",
            "row = first_row kept",
            "content",
        )

    def keep_one_per_group(self, documents: DataFrame) -> DataFrame:
        """Deduplicate documents, keeping each component's canonical row with all its columns."""
        return filter_documents(documents, self.components(documents))
