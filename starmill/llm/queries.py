"""Jobs that run each operator on a directory of Parquet tables with production settings.

The operators produce files, spans and sequences; these jobs return rows for auditing that output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm.documents import doc_id
from starmill.llm.embedding_dedup import HyperplaneDedup
from starmill.llm.exact_dedup import DigestIndex
from starmill.llm.labels import is_held_out, select_training_labels
from starmill.llm.license_templates import BASE_PHRASES
from starmill.llm.licenses import scan_licenses
from starmill.llm.mixing import Mixture
from starmill.llm.packing import PackedSequences, pack_sequences
from starmill.llm.quality import QualityModel
from starmill.llm.sharding import document_bytes, write_shards
from starmill.llm.simhash import SimHash
from starmill.llm.token_store import TokenStore
from starmill.llm.tokenizing import Vocabulary, with_checksum
from starmill.llm.toxicity import ToxicityScorer
from starmill.sources.files import join_path
from starmill.workspace import create_scratch_dir

END_ID = 1
MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5
SHARD_BYTES = 32 << 20
NEAR_DUPLICATE_SIMHASH = SimHash(shingle_words=4, max_distance=4)
MIXTURE = Mixture(weights=(5, 2, 1), volume=1.5, max_epochs=2)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(base, f"{name}.parquet"))


def stored_token_ids(spark: SparkSession, base: str) -> DataFrame:
    """Write all token ids as ORC, and read back each document's offset, length and checksum."""
    vocabulary = Vocabulary.load("word_bpe_49k.json", END_ID)
    documents = read_table(spark, base, "documents")
    tokens_df = TokenStore.write(
        documents, create_scratch_dir(spark), vocabulary
    ).read()
    return with_checksum(tokens_df.withColumn("n_tokens", F.size("ids").cast("long")))


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Add all documents to a new digest index, and report the copy retained for each document."""
    index = DigestIndex(spark, create_scratch_dir(spark))
    result_df = index.add(read_table(spark, base, "documents"), batch="documents")
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return result_df.select("doc_id", "keep_id", "group_size", "kept", digest)


def near_duplicate_texts(spark: SparkSession, base: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    components_df = NEAR_DUPLICATE_SIMHASH.components(
        read_table(spark, base, "documents")
    )
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    return components_df.select("doc_id", fingerprint_hex, "component_id", "kept")


def _select_predictions(
    scored_df: DataFrame, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *extra_cols
    )


def train_quality_model(documents: DataFrame, base: str) -> QualityModel:
    """Train the quality model on the labeled documents outside the holdout set."""
    labels = read_table(documents.sparkSession, base, "labels")
    return QualityModel.fit(documents, select_training_labels(labels, "quality"))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score every document's quality with a model trained without the holdout labels."""
    documents = read_table(spark, base, "documents")
    score = train_quality_model(documents, base).score().alias("score")
    return _select_predictions(documents.select(doc_id(), score), MIN_QUALITY)


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Report how many words each document contributes to a mix 1.5 times the corpus size."""
    plan_df = MIXTURE.plan(read_table(spark, base, "documents"))
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score every document's toxicity from its nearest labeled examples outside the holdout set."""
    labels = select_training_labels(read_table(spark, base, "labels"), "toxic")
    scored_df = ToxicityScorer().score(read_table(spark, base, "documents"), labels)
    return _select_predictions(scored_df, MIN_TOXICITY, "evidence")


def near_duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Link vectors with cosine similarity >= 0.95, and keep the first per connected component."""
    return HyperplaneDedup(threshold=0.95).components(
        read_table(spark, base, "embeddings")
    )


def license_findings(spark: SparkSession, base: str) -> DataFrame:
    """Summarize each document's license spans: base phrase matches and all detected labels."""
    scanned_df = scan_licenses(read_table(spark, base, "documents"))
    spans = F.col("spans")
    base_spans = F.filter(spans, lambda span: span["template"] < len(BASE_PHRASES))

    def format_labels(span_array: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(span_array["label"])), ",")

    return scanned_df.select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("long").alias("n_base"),
        F.array_min(base_spans["first_word"]).alias("first_word"),
        F.array_max(base_spans["first_word"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        F.ifnull(F.array_max(spans["similarity"]), F.lit(0.0)).alias("score"),
    )


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents to shards of at most 32 MiB, and read back their shard assignments."""
    documents = read_table(spark, base, "documents")
    scratch_dir = create_scratch_dir(spark)
    shards_df = write_shards(documents, join_path(scratch_dir, "shards"), SHARD_BYTES)
    return shards_df.select(doc_id(), "shard", document_bytes().alias("n_bytes"))


def build_training_sequences(documents: DataFrame) -> PackedSequences:
    """Pack documents into sequences of 2048 tokens."""
    return pack_sequences(
        documents, Vocabulary.load("byte_bpe_50k.json", END_ID), window=2048
    )


def packed_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Pack all documents into training sequences, and return each chunk's position and checksum."""
    packed = build_training_sequences(read_table(spark, base, "documents"))
    return with_checksum(packed.pieces(), packed.id_bytes).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
