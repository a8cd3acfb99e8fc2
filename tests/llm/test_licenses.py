import random
import re
from collections import Counter

import pytest

from starmill.llm import queries
from starmill.llm.license_templates import Template
from starmill.llm.licenses import scan_licenses
from tests.llm.corpus import as_frame, generate_text, read_rows, write_corpus

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def reference_phrase_search(doc_id: int | None, text: str | None) -> tuple:
    lowercase_text = (text or "").encode().lower().decode()
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text)
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start, word in enumerate(words)
        if phrase.startswith(word)
        and words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({m[1] for m in matches}))
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(words), len(matches), first, last, labels


def assert_matches_reference_search(spark, corpus_dir: str) -> dict:
    actual = queries.license_findings(spark, corpus_dir).collect()
    expected = Counter(
        reference_phrase_search(*row[:2]) for row in read_rows(corpus_dir)
    )
    assert Counter(row[:6] for row in actual) == expected
    for row in actual:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0.8 <= row.score <= 1 if row.labels else row.score == 0
    return {row.doc_id: row.labels for row in actual}


def test_base_phrase_findings_match_reference_search(spark, corpus):
    assert_matches_reference_search(spark, corpus)


@pytest.mark.parametrize("limits", [{}, {"broadcast_bytes": 0, "task_rows": 5000}])
def test_handles_adjacent_malformed_and_trailing_phrases(
    spark, tmp_path, set_limits, limits
):
    set_limits(**limits)
    # Synthetic license notices, several of them deliberately malformed.
    texts = [
        "CC BY-NC cc_by_nc, Cc\nby\x00nc cc by",
        "under the MIT License" * 3 + " under the MIT license " * 500,
        "under the mit mit license; the mit license under the mit; Apache License version 20",
        "under the MİT license, écc by nc, cc by nc",
        f"Apache License, Version 2.0 {generate_text(1, 30_000)} All rights reserved. cc by nc",
        "This is free and truly unencumbered software, given into the public domain.",
    ]
    corpus_dir = write_corpus(
        tmp_path, [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    )
    labels = assert_matches_reference_search(spark, corpus_dir)
    long_text_labels = "all-rights-reserved,apache-2,cc-by-nc"
    assert [labels[i] for i in range(6)] == [
        "cc-by-nc",
        "mit",
        "",
        "",
        long_text_labels,
        "unlicense",
    ]


def min_edit_distance(template: list[str], words: list[str], anywhere: bool) -> int:
    row = [0 if anywhere else j for j in range(len(words) + 1)]
    for i, template_word in enumerate(template, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(words):
            row.append(
                min(
                    prev_row[j] + (word != template_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def test_edited_notices_match_iff_within_max_edit_distance(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(12)]
    template = rng.choices(vocabulary, k=20)
    texts = []
    for _ in range(400):
        words = list(template)
        for _ in range(rng.randint(0, 9)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = rng.choices(
                vocabulary, k=rng.randint(0, 1)
            )
        padding = (
            rng.choices([*vocabulary, "other"], k=rng.randint(0, 9)) for _ in "ab"
        )
        texts.append(next(padding) + words + next(padding))
    documents = as_frame(spark, list(enumerate(map(" ".join, texts))))
    actual = scan_licenses(
        documents, [Template("own", " ".join(template), 0.8)]
    ).collect()
    assert 100 < sum(bool(row.spans) for row in actual) < 390
    for doc_id, _, spans in actual:
        distance = min_edit_distance(template, texts[doc_id], anywhere=True)
        assert [span.similarity for span in spans] == (
            [1 - distance / 20] if distance <= 4 else []
        )
        for span in spans:
            span_words = texts[doc_id][span.first_word : span.end_word]
            assert min_edit_distance(template, span_words, anywhere=False) == distance


@pytest.mark.parametrize(
    "template", [Template("x", "two words"), Template("x", "a b c d e", 0.8)]
)
def test_rejects_template_without_guaranteed_trigram_overlap(spark, template):
    with pytest.raises(ValueError, match="share no 3 words"):
        scan_licenses(as_frame(spark, []), [template])
