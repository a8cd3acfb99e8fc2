from collections import Counter

import corpus_pipeline
from starmill.llm import queries
from tests.llm.corpus import bag, read_rows, split_words


def test_each_stage_processes_previous_stage_output(spark, corpus, tmp_path):
    stage_dfs = [queries.read_table(spark, corpus, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], corpus).write.parquet(str(tmp_path / name))
        stage_dfs.append(spark.read.parquet(str(tmp_path / name)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, exact_deduped, near_deduped, mixed = map(bag, stage_dfs[:-1])
    assert (
        raw >= filtered >= exact_deduped >= near_deduped
        and near_deduped + near_deduped >= mixed
    )

    score_col = queries.train_quality_model(stage_dfs[0], corpus).score()
    scored_rows = stage_dfs[0].select("doc_id", score_col).collect()
    assert Counter(row[0] for row in filtered.elements()) == Counter(
        i for i, s in scored_rows if s >= 0.3
    )
    texts = [
        {tuple(split_words(row[1])) for row in rows}
        for rows in (filtered, exact_deduped)
    ]
    assert (
        texts[0] == texts[1]
        and len({row[1] or "" for row in exact_deduped}) == exact_deduped.total()
    )
    components = queries.NEAR_DUPLICATE_SIMHASH.components(stage_dfs[2])
    assert bag(components.where("kept"), "doc_id") == bag(stage_dfs[3], "doc_id")
    planned_word_count = sum(
        row.taken for row in queries.MIXTURE.plan(stage_dfs[3]).collect()
    )
    assert (
        sum(len(split_words(row[1])) for row in mixed.elements()) == planned_word_count
    )
    first_pieces = stage_dfs[5].selectExpr("inline(pieces)").where("start = 0")
    assert bag(first_pieces, "doc_id") == bag(stage_dfs[4], "doc_id")


def test_pipeline_packs_high_quality_documents_and_drops_low_quality(spark, small, out):
    corpus_pipeline.main([small, str(out)])
    sequences = spark.read.parquet(str(out)).collect()
    packed_ids = {piece.doc_id for sequence in sequences for piece in sequence.pieces}
    labels = read_rows(small, "labels", "doc_id", "quality")
    confusion_matrix = Counter(
        (quality, doc_id in packed_ids) for doc_id, quality in labels
    )
    assert (
        confusion_matrix[0, True] <= 1
        and confusion_matrix[1, True] > 4 * confusion_matrix[1, False]
    )
