import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, combinations_with_replacement
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from starmill.llm import queries
from starmill.llm.kernels import layouts, tokens
from starmill.llm.packing import pack_sequences
from starmill.llm.token_store import OrcLayout, TokenStore
from starmill.llm.tokenizing import Vocabulary
from starmill.sources.files import resolve_hadoop_path
from tests.llm.corpus import (
    as_frame,
    make_edge_case_rows,
    bag,
    generate_text,
    read_rows,
)

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
_COUNTS = st.integers(0, 10**10) | st.integers(0, 3)
_FRAGMENTS = [*"  \n\t\r.,'aZs1Σé語\x00\x1c\x85\xa0́ 　", "'ll", "<|endoftext|>"]


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_str(Vocabulary.load(name, 1).definition)


@cache
def encoder(name: str) -> tokens.CachingEncoder:
    return tokens.CachingEncoder(Vocabulary.load(name, 1).definition)


def encode_token_ids(name: str, text: str | None) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 1]


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(_FRAGMENTS), max_size=30).map("".join) | st.text()
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, counts = encoder(name).encode(pa.array(texts, pa.string()), 1)
    expected = [encode_token_ids(name, text) for text in texts]
    assert ids.tolist() == sum(expected, [])
    assert counts.tolist() == list(map(len, expected))


def test_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 500)
    for text in (generate_text(seed % 3, 200) for seed in range(6)):
        assert encoder(BYTES).encode(pa.array([text]), 1)[
            0
        ].tolist() == encode_token_ids(BYTES, text)


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    prefix_tokenizer = Tokenizer.from_str(tokenizer(BYTES).to_str())
    prefix_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    text = generate_text(1, 100)
    ids, _ = tokens.CachingEncoder(prefix_tokenizer.to_str()).encode(
        pa.array([text]), 1
    )
    assert ids.tolist() == [
        *prefix_tokenizer.encode(text, add_special_tokens=False).ids,
        1,
    ]


def test_stored_tokens_form_contiguous_stream_ordered_by_doc_id(spark, corpus):
    actual = sorted(
        queries.stored_token_ids(spark, corpus).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, encode_token_ids(WORDS, text)) for doc_id, text, _ in read_rows(corpus)
    ]
    assert Counter(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in actual
    ) == Counter((doc_id, len(ids), crc(ids)) for doc_id, ids in expected)
    sort_keys = [(row.doc_id is None, row.doc_id or 0) for row in actual]
    assert sort_keys == sorted(sort_keys)
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual),
    ][:-1]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> TokenStore:
    documents_df = as_frame(spark, [(2 * i, generate_text(i, 30)) for i in range(6000)])
    layout = OrcLayout(files=2, stripe_bytes=1 << 16, index_stride=1000)
    store_dir = str(tmp_path_factory.mktemp("store"))
    return TokenStore.write(documents_df, store_dir, Vocabulary.load(WORDS, 1), layout)


def test_orc_files_have_stripes_with_rle_row_indexes_and_bloom_filters(spark, store):
    paths = list(Path(store.ids_folder).glob("*.orc"))
    assert len(paths) == store.manifest().count() == 2
    orc = spark._jvm.org.apache.orc.OrcFile
    options = orc.readerOptions(spark._jsc.hadoopConfiguration())
    reader = orc.createReader(resolve_hadoop_path(spark, str(paths[0]))[1], options)
    assert len(reader.getStripes()) > 1
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    streams = {(s.getColumn(), s.getKind().toString()) for s in footer.getStreamsList()}
    id_col = 1
    token_col = reader.getSchema().findSubtype("ids").getId() + 1
    assert {
        (id_col, "BLOOM_FILTER_UTF8"),
        (id_col, "ROW_INDEX"),
        (token_col, "ROW_INDEX"),
    } <= streams
    assert footer.getColumns(token_col).getKind().toString() == "DIRECT_V2"


def test_orc_file_reads_are_split_across_tasks(spark, store):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1 << 16)
    try:
        rows = (
            store.read()
            .selectExpr("spark_partition_id() task", "start", "n_tokens")
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    rows.sort(key=lambda row: row.start)
    assert len({row.task for row in rows}) > 2
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:6000]


def test_lookup_scans_only_matching_row_group(spark, store):
    def lookup_with_scan_count(doc_id: int) -> tuple[list, int]:
        lookup_df = TokenStore(spark, store.folder).lookup([doc_id])
        rows = lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return [row.ids for row in rows], scan.metrics().apply("numOutputRows").value()

    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        (hit_ids, hit_scanned), (miss_ids, miss_scanned) = lookup_with_scan_count(
            200
        ), lookup_with_scan_count(201)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert (
        hit_ids == [encode_token_ids(WORDS, generate_text(100, 30))]
        and 0 < hit_scanned <= 1000
    )
    assert (miss_ids, miss_scanned) == ([], 0)


def test_packed_chunks_are_contiguous_and_cover_each_token_once(spark, corpus):
    result_df = queries.packed_pieces(spark, corpus).cache()
    encoded = [
        (doc_id, encode_token_ids(BYTES, text)) for doc_id, text, _ in read_rows(corpus)
    ]
    assert bag(
        result_df, "doc_id", "start", "length", "ids_crc32", "doc_tokens"
    ) == Counter(
        (doc_id, start, len(chunk := ids[start : start + 2048]), crc(chunk), len(ids))
        for doc_id, ids in encoded
        for start in range(0, len(ids), 2048)
    )
    seq_lengths = defaultdict(int)
    placements = bag(result_df, "sequence_id", "offset", "length")
    for sequence_id, offset, length in sorted(placements.elements()):
        assert offset == seq_lengths[sequence_id]
        seq_lengths[sequence_id] += length
    result_df.unpersist()
    assert (
        list(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values(), default=0) <= 2048
    )
    assert sum(seq_lengths.values()) >= 0.99 * 2048 * (len(seq_lengths) - 1)


@pytest.mark.parametrize("pad_id", [7, 70_000])
def test_sequences_are_padded_unless_length_is_power_of_two(spark, set_limits, pad_id):
    set_limits(broadcast_bytes=0, task_rows=10)
    rows = make_edge_case_rows()[:-1]
    packed = pack_sequences(
        as_frame(spark, rows), Vocabulary.load(BYTES, 1), 67, 3, 20, pad_id
    )
    chunks_by_doc = defaultdict(dict)
    for sequence in packed.sequences.collect():
        ids = np.frombuffer(sequence.ids, f"<u{packed.id_bytes}").tolist()
        n = sequence.n_tokens
        assert ids[n:] == ([] if n.bit_count() == 1 else [pad_id] * (67 - n))
        for chunk in sequence.pieces:
            chunks_by_doc[chunk.row][chunk.start] = ids[
                chunk.offset : chunk.offset + chunk.length
            ]
    reassembled = [
        sum((chunks[start] for start in sorted(chunks)), [])
        for chunks in chunks_by_doc.values()
    ]
    assert sorted(reassembled) == sorted(
        encode_token_ids(BYTES, text) for _, text, _ in rows
    )


@pytest.mark.parametrize("depth", [1, 2, 3, 4])
def test_enumerates_all_combinations_summing_to_sequence_length(depth):
    expected = [
        c
        for c in combinations_with_replacement(range(17, -1, -1), depth)
        if sum(c) == 17
    ]
    assert list(
        map(tuple, layouts.enumerate_length_combinations(17, depth).tolist())
    ) == sorted(expected)


@settings(deadline=None)
@given(st.lists(_COUNTS, min_size=1, max_size=40))
def test_solve_repeats_finds_nonnegative_least_squares_optimum(counts):
    combinations = layouts.enumerate_length_combinations(len(counts), 3)
    packing_matrix = np.array(
        [np.bincount(c, minlength=len(counts) + 1)[1:] for c in combinations]
    )
    repeats = layouts.solve_repeats(combinations, np.array([0, *counts]))
    neg_gradient = (
        packing_matrix @ (counts - repeats @ packing_matrix) / max(1, *counts)
    )
    assert repeats.min() >= 0 and neg_gradient.max() < 1e-7
    assert np.abs(neg_gradient[repeats > 0]).max(initial=0) < 1e-7


@settings(deadline=None)
@given(st.lists(_COUNTS, min_size=4, max_size=60), st.integers(1, 4))
def test_layouts_cover_length_histogram_exactly(counts, step):
    packed_counts = Counter()
    for length_counts, repeats, padding in layouts.plan_layouts(
        np.array([0, *counts]), 3, step
    ):
        assert repeats > 0 and 0 <= padding == len(counts) - sum(
            length_counts.elements()
        )
        packed_counts.update(
            {length: n * repeats for length, n in length_counts.items()}
        )
    assert packed_counts == Counter(dict(enumerate(counts, 1)))


def test_least_squares_packing_is_optimal_where_greedy_is_not():
    histogram = np.bincount([51, 26, 23] * 600 + [45, 28, 27] * 300, minlength=101)
    assert (
        sum(layout.repeats for layout in layouts.plan_layouts(histogram, 3, 1)) == 900
    )
    assert sum(layout.repeats for layout in layouts.plan_layouts(histogram, 1, 1)) > 900
