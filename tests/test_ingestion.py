import pytest

from starmill.operators.parsing import parse_lines
from starmill.plans import ingestion
from starmill.sources import files, schemas
from starmill.sources.keyed_table import KeyedTable
from tests.support import (
    assert_results_equal,
    read_json,
    run_sql,
    get_job_sql,
    write_tables,
)

# Synthetic catalog lines, most deliberately malformed, mapped to their expected parse results.
MOVIE_LINES = {
    '1,"Amer, Pres (1995)",A|B': ("accepted", 1, "Amer, Pres (1995)", "A|B"),
    '2,"Say ""Hi"" (2000)",C': ("accepted", 2, 'Say "Hi" (2000)', "C"),
    '"-3","Slash\\", null ': ("accepted", -3, "Slash\\", " null "),
    "x,bad,D": ("rejected", None, None, None),
    '4,"open,D': ("rejected", None, None, None),
    '5,"closed"early,D': ("rejected", None, None, None),
    '6,"",D': ("rejected", None, None, None),
    "7,a,b,c": ("rejected", None, None, None),
    " ": ("rejected", None, None, None),
    "": ("skipped", None, None, None),
    "movieId,title,genres": ("skipped", None, None, None),
}


def test_csv_lines_are_parsed_strictly(spark):
    lines_df = spark.createDataFrame(
        [(line,) for line in MOVIE_LINES], "raw_line string"
    )
    assert {
        row[0]: row[1:] for row in parse_lines(lines_df, schemas.MOVIES).collect()
    } == MOVIE_LINES


def test_ingest_writes_ratings_and_quarantine_and_overwrites_on_rerun(
    spark, odd, tmp_path, config, out
):
    ingestion.ingest_rating_files(spark, odd, config)
    base = write_tables(
        tmp_path / "in", rating_lines=[(1, "f", "1,2,3.5,4"), (2, "f", "1;2")]
    )
    ingestion.ingest_rating_files(spark, base, config)
    output_dir = out / "ingest_rating_files"
    assert spark.read.parquet(str(output_dir / "ratings.parquet")).collect() == [
        (1, 1, 2, 3.5, 4)
    ]
    assert spark.read.parquet(str(output_dir / "quarantine.parquet")).collect() == [
        (2, "f", "1;2")
    ]
    assert read_json(output_dir / "report.json") == {
        "rows_loaded": 1,
        "lines_rejected": 1,
    }


def test_line_order_is_preserved_across_file_splits(spark, tmp_path, config):
    base = write_tables(tmp_path / "in")
    updates = "".join(f"{i % 3},Title {i},A\n" for i in range(3000))
    (tmp_path / "in" / "delivery.csv").write_text("movieId,title,genres\n" + updates)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4096)
    try:
        csv_config = config.override(paths={"movie_lines": "*.csv"})
        merged_rows = ingestion.merge_movie_catalog(spark, base, csv_config).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(row.title for row in merged_rows) == [
        "Title 2997",
        "Title 2998",
        "Title 2999",
    ]


def test_union_of_valid_and_rejected_rows_equals_input(spark, odd, config, out):
    rejected_df = ingestion.validate_ratings(spark, odd, config)
    valid_df = spark.read.parquet(str(out / "validate_ratings" / "ratings.parquet"))
    assert_results_equal(
        valid_df.union(rejected_df.drop("reason")), run_sql(odd, "FROM ratings")
    )


@pytest.mark.parametrize(
    "job", [ingestion.merge_rating_feed, ingestion.merge_movie_catalog]
)
def test_merge_is_idempotent(spark, odd, config, job):
    first_result = job(spark, odd, config).drop("outcome").toArrow()
    rerun_df = job(spark, odd, config)
    assert {row.outcome for row in rerun_df.collect()} == {"kept"}
    assert_results_equal(rerun_df.drop("outcome"), first_result)


def test_interrupted_merge_preserves_previous_version_and_can_be_retried(
    spark, odd, config, out
):
    original_write_json = files.write_json

    def fail_before_commit(session, path, document):
        if "1.changes" in path:
            raise OSError("stopped")
        original_write_json(session, path, document)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "write_json", fail_before_commit)
        ingestion.merge_rating_feed(spark, odd, config)

    path = str(out / "merge_rating_feed" / "current_ratings")
    table = KeyedTable(spark, path, ["user_id", "movie_id"], schemas.RATINGS.schema)
    assert_results_equal(
        table.read(), run_sql(odd, get_job_sql("latest_ratings")).drop("n_versions")
    )
    merged_df = ingestion.merge_rating_feed(spark, odd, config)
    assert_results_equal(merged_df, run_sql(odd, get_job_sql("merge_rating_feed")))
