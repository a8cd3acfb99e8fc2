import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starmill.llm import queries
from starmill.llm.kernels import boosting, statistics, votes
from starmill.llm.kernels.block_max import BlockMaxIndex
from starmill.llm.labels import sample_examples
from starmill.llm.quality import QualityModel
from starmill.llm.toxicity import ToxicityScorer
from tests.llm.corpus import as_frame, bag, generate_text, read_rows, write_corpus

JOBS = [
    (queries.quality_scores, "quality", 0.3),
    (queries.toxicity_scores, "toxic", 0.5),
]
# Made-up words used as placeholders for toxic terms.
INSULTS = ["grolp", "snarfle", "blurg", "vexnok", "drubb"]


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize(("job", "label", "threshold"), JOBS)
def test_scores_every_row_using_only_its_text(spark, corpus, job, label, threshold):
    rows = read_rows(corpus)
    actual = job(spark, corpus).collect()
    assert Counter(row.doc_id for row in actual) == Counter(row[0] for row in rows)
    text_by_id = {doc_id: text or "" for doc_id, text, _ in rows}
    score_by_text = {}
    for row in actual:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        assert row.held_out == is_held_out(row.doc_id)
        if row.doc_id not in (None, 51):
            assert (
                score_by_text.setdefault(text_by_id[row.doc_id], row.score) == row.score
            )


@pytest.mark.parametrize(("job", "label", "threshold"), JOBS)
def test_held_out_precision_and_recall_meet_targets(
    spark, large, job, label, threshold
):
    labels = dict(read_rows(large, "labels", "doc_id", label))
    predictions = job(spark, large).where("held_out").collect()
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in predictions
        if row.doc_id in labels
    )
    for class_id in (0, 1):
        true_positives = confusion_matrix[class_id, class_id]
        assert true_positives >= 0.9 * (
            true_positives + confusion_matrix[class_id, 1 - class_id]
        )
        assert true_positives >= 0.95 * (
            true_positives + confusion_matrix[1 - class_id, class_id]
        )


@pytest.mark.parametrize(("job", "label", "threshold"), JOBS)
def test_scores_ignore_sources_and_held_out_labels(
    spark, small, tmp_path, job, label, threshold
):
    labels = read_rows(small, "labels", "doc_id", "quality", "toxic")
    flipped_labels = [
        (i, 1 - q, 1 - t) if is_held_out(i) else (i, q, t) for i, q, t in labels
    ]
    modified_corpus = write_corpus(
        tmp_path, [row[:2] for row in read_rows(small)][::-1], flipped_labels
    )
    assert bag(job(spark, small), "doc_id", "score") == bag(
        job(spark, modified_corpus), "doc_id", "score"
    )


def test_scores_are_constant_without_valid_labels(spark):
    documents = as_frame(spark, [(1, "a b"), (2, None)])
    labels = spark.createDataFrame(
        [(1, None), (None, 1), (2, 5)], "doc_id long, label int"
    )
    assert bag(documents.select(QualityModel.fit(documents, labels).score())) == {
        (0.5,): 2
    }
    scores = [row.score for row in ToxicityScorer().score(documents, labels).collect()]
    assert scores == pytest.approx([0.25, 0.25])


def test_example_sample_is_bounded_and_independent_of_partitioning(spark):
    labels = spark.range(5000).selectExpr("id div 2 doc_id", "id % 2 label")
    samples = [
        bag(sample_examples(labels.repartition(n), 40, seed=1).frame) for n in (1, 7)
    ]
    assert (
        samples[0] == samples[1]
        and [label for _, label in samples[0].elements()] == [0.5] * 40
    )


def test_text_features_match_known_values():
    features = statistics.compute_text_features(
        pa.array(["", "Go go 12!\nGo go 12!\nend", "end"])
    )
    assert all(values[0] == 0 for values in features.values())
    expected = {
        "bytes": 23,
        "upper_case_share": 2 / 23,
        "digit_share": 4 / 23,
        "words": 7,
        "word_length": 17 / 7,
        "distinct_word_share": 3 / 7,
        "doubled_word_share": 2 / 7,
        "commonest_word_share": 4 / 7,
        "distinct_line_share": 2 / 3,
    }
    assert {name: features[name][1] for name in expected} == pytest.approx(expected)
    assert features["doubled_word_share"][2] == 0


def test_boosted_trees_learn_xor_and_match_reference_traversal():
    features = np.random.default_rng(0).standard_normal((4000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > -0.5)).astype(float)
    forest = boosting.fit_forest(
        features[:3000], labels[:3000], boosting.BoostingParams(trees=30)
    )
    probabilities = forest.predict(features[3000:])
    assert ((probabilities > 0.5) == labels[3000:]).mean() > 0.97
    for row, probability in zip(features[3000:3020], probabilities):
        margin = forest.bias
        for split_features, thresholds, leaves in zip(*forest[1:]):
            node = 0
            while node < len(split_features):
                node = 2 * node + (
                    2 if row[split_features[node]] > thresholds[node] else 1
                )
            margin += leaves[node - len(split_features)]
        assert probability == pytest.approx(1 / (1 + math.exp(-margin)))


@pytest.mark.parametrize(("k", "block"), [(1, 4), (7, 8), (2000, 64)])
def test_block_max_search_is_exact_and_skips_blocks(monkeypatch, k, block):
    rng = np.random.default_rng(k)
    vectors = rng.integers(1, 9, (1000, 60)) / 16 * (rng.random((1000, 60)) < 0.05)
    examples, terms = np.nonzero(vectors)
    index = BlockMaxIndex.build(examples, terms, vectors[examples, terms], 60, block)
    visited = []
    original_cosines = BlockMaxIndex._cosines

    def spy_on_cosines(*args):
        visited.extend(original_cosines(*args)[0])
        return original_cosines(*args)

    monkeypatch.setattr(BlockMaxIndex, "_cosines", spy_on_cosines)
    for query in vectors[:100]:
        dot_products = vectors @ query
        expected = [
            i for i in np.argsort(-dot_products, stable=True)[:k] if dot_products[i] > 0
        ]
        neighbors, cosines = index.nearest(np.flatnonzero(query), query[query > 0], k)
        assert (
            neighbors.tolist() == expected
            and cosines.tolist() == dot_products[expected].tolist()
        )
    n_scored = len(visited)
    n_overlapping = (vectors @ vectors[:100].T > 0).sum()
    assert (
        n_scored == n_overlapping if k > len(vectors) else n_scored < n_overlapping / 2
    )


def test_evidence_matches_reference_tf_idf_nearest_neighbors(spark):
    rng = random.Random(5)
    toxic_phrases = [
        " ".join(rng.choices(INSULTS, k=4 * (i % 4 == 0))).upper() for i in range(400)
    ]
    rows = [
        (i, f"note{i} {'filler ' * rng.randint(1, 90)} {toxic_phrases[i]}!")
        for i in range(400)
    ]
    rows.append((400, f"{generate_text(1, 5000)} {' '.join(INSULTS * 3)}"))
    labels = spark.range(300).selectExpr("id doc_id", "int(id % 4 = 0) label")
    scorer = ToxicityScorer(votes.VotingParams(neighbors=5, block=4), dilutions=(1.0,))
    actual = {
        row.doc_id: row for row in scorer.score(as_frame(spark, rows), labels).collect()
    }

    tokenized_docs = [re.findall(r"\w+", text.lower()) for _, text in rows]
    term_counts = np.array(
        [[tokens.count(term) for term in INSULTS] for tokens in tokenized_docs]
    )
    idf = 1 + np.log((1 + len(rows)) / (1 + (term_counts > 0).sum(axis=0)))
    vectors = (term_counts > 0) * (1 + np.log(np.maximum(term_counts, 1))) * idf
    vectors /= np.sqrt(
        (vectors**2).sum(axis=1) + np.sqrt(list(map(len, tokenized_docs)))
    )[:, None]
    for doc_id, cosines in enumerate(vectors @ vectors[:300].T):
        evidence = actual[doc_id].evidence
        assert [e.cosine for e in evidence] == pytest.approx(
            sorted(cosines[cosines > 0])[::-1][:5]
        )
        assert all(
            e.cosine == pytest.approx(cosines[e.doc_id]) and e.label == 1
            for e in evidence
        )
        assert (actual[doc_id].score > 0.5) == (doc_id % 4 == 0)


def test_calibration_recovers_true_slope_and_intercept():
    rng = np.random.default_rng(0)
    margins = 3 * rng.standard_normal(50_000)
    labels = rng.random(50_000) < boosting.sigmoid(0.5 * margins - 1)
    assert votes.fit_calibration(margins, labels)[1:] == pytest.approx(
        (0.5, -1), abs=0.05
    )
