"""Streaming jobs that maintain per-day, per-movie and per-user statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.concurrency import concurrently
from starmill.config import DEFAULTS, Config
from starmill.functions.aggregates import alias_columns, totals
from starmill.functions.numbers import SECONDS_PER_DAY, floor_div, ceil_epoch_seconds
from starmill.functions.ratings import PAIR_KEYS
from starmill.operators.cleaning import current_ratings
from starmill.operators.joins import Lookup
from starmill.operators.merging import rating_changes
from starmill.operators.ranking import top_k_per_group
from starmill.sources import schemas
from starmill.streaming.runner import StreamJob
from starmill.workspace import stage

# An event is late if it is received more than this many seconds after its event time (rated_at).
LATE_AFTER_SECONDS = SECONDS_PER_DAY
TREND_DAYS = 7


def _rated_day() -> Column:
    return floor_div(F.col("rated_at"), SECONDS_PER_DAY).alias("day")


def _day_start_seconds(day_col: str) -> Column:
    return F.try_multiply(day_col, F.lit(SECONDS_PER_DAY))


def stream_daily_distribution(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Count ratings by value and UTC event date; late events update their original date."""
    job = StreamJob(spark, base, config, "stream_daily_distribution")
    is_late = ceil_epoch_seconds(F.col("received_at")) - LATE_AFTER_SECONDS > F.col(
        "rated_at"
    )
    agg_exprs = alias_columns(n_ratings=F.count("*"), n_late=F.count_if(is_late))
    daily_df = job.events().groupBy(_rated_day(), "rating").agg(*agg_exprs)
    return job.materialize("daily_distribution", daily_df, ["day", "rating"]).select(
        _day_start_seconds("day").alias("day_start"), "rating", "n_ratings", "n_late"
    )


def stream_trending_movies(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Maintain the most-rated catalog movies for each seven-day sliding window.

    Deduplicated events are counted by day and movie. Each batch reranks only the affected windows.
    """
    job = StreamJob(spark, base, config, "stream_trending_movies")
    titles = Lookup.of(job.data.movies().select("movie_id", "title"), "movie_id")
    agg_exprs = alias_columns(num_ratings=F.count("*"), stars=F.sum("rating"))
    daily_df = job.events().groupBy(_rated_day(), "movie_id").agg(*agg_exprs)
    daily_table = job.table("daily_counts", ["day", "movie_id"], daily_df.schema)
    trending_table = job.table(
        "trending_movies",
        ["period", "place"],
        "period long, place int, movie_id long, title string, num_ratings long, avg_rating double",
    )
    window_starts = F.explode(F.sequence(F.col("day") - (TREND_DAYS - 1), "day"))
    window_days = F.explode(F.sequence("period", F.col("period") + (TREND_DAYS - 1)))

    def update_rankings(batch: Lookup, version: int) -> None:
        windows_df = batch.frame.select(window_starts.alias("period")).distinct()
        _, affected_windows = concurrently(
            spark,
            lambda: daily_table.upsert(version, batch.frame),
            lambda: Lookup.of(windows_df.withColumn("day", window_days), "day"),
        )
        counts_df = (
            affected_windows.join(daily_table.read())
            .groupBy("period", "movie_id")
            .agg(*totals("num_ratings", "stars"))
            .withColumn("avg_rating", F.col("stars") / F.col("num_ratings"))
        )
        order_by = [F.desc("num_ratings"), "movie_id"]
        k = config.profiling.top_movies
        trending_table.upsert(
            version, top_k_per_group(titles.join(counts_df), ["period"], order_by, k)
        )

    job.run(daily_df, update_rankings, "update")
    ranked_df = trending_table.read()
    return ranked_df.select(
        _day_start_seconds("period").alias("period_start"), *ranked_df.columns[1:]
    )


def stream_movie_stats(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Maintain each movie's user count and average rating as ratings are inserted or updated.

    Statistics are initialized from historical ratings, then updated with each batch's net changes.
    """
    job = StreamJob(spark, base, config, "stream_movie_stats")
    ratings_table = job.table("current_ratings", PAIR_KEYS, schemas.RATINGS.schema)
    stats_table = job.table(
        "movie_stats",
        ["movie_id"],
        "movie_id long, num_users long, stars double, new_users long",
    )
    ratings_table.upsert(0, current_ratings(job.data.valid))
    initial_aggs = alias_columns(
        num_users=F.count("*"), stars=F.sum("rating"), new_users=F.lit(0)
    )
    stats_table.upsert(
        0, ratings_table.read(before=1).groupBy("movie_id").agg(*initial_aggs)
    )

    insert_count = F.count_if(F.isnull("previous"))
    rating_delta = F.sum(
        F.col("rating").cast("double") - F.ifnull("previous.rating", F.lit(0.0))
    )

    def apply_changes(batch: Lookup, version: int) -> None:
        existing_df = ratings_table.read(version, batch.distinct(*PAIR_KEYS))
        changes_df = stage(
            rating_changes(existing_df, current_ratings(batch.frame))
        ).frame
        increments_df = changes_df.groupBy("movie_id").agg(
            *alias_columns(
                num_users=insert_count, stars=rating_delta, new_users=insert_count
            )
        )
        concurrently(
            spark,
            lambda: ratings_table.upsert(version, changes_df),
            lambda: stats_table.accumulate(
                version, increments_df, *totals("num_users", "stars", "new_users")
            ),
        )

    job.run(job.deliveries(), apply_changes)
    avg_rating = (F.col("stars") / F.col("num_users")).alias("avg_rating")
    return stats_table.read().select("movie_id", "num_users", avg_rating, "new_users")


def stream_cold_start_exits(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Find users who reach the cold-start threshold through the feed, and the qualifying event.

    Per-user state holds only counts and the first ``min_user_ratings`` events by ``received_at``.
    This is enough to identify the qualifying event even when events arrive out of order.
    """
    job = StreamJob(spark, base, config, "stream_cold_start_exits")
    min_ratings = config.preprocessing.min_user_ratings
    arrival_order = ["received_at", "event_id"]
    progress_table = job.table(
        "user_progress",
        ["user_id"],
        "user_id long, n_before long, n_events long, "
        "earliest array<struct<received_at: timestamp, event_id: long, rated_at: long>>",
    )
    initial_aggs = alias_columns(
        n_before=F.count("*"), n_events=F.lit(0), earliest=F.array()
    )
    progress_table.upsert(0, job.data.valid.groupBy("user_id").agg(*initial_aggs))
    earliest_events = F.slice(
        F.sort_array(F.flatten(F.collect_list("earliest"))), 1, min_ratings
    )

    def update_progress(batch: Lookup, version: int) -> None:
        counts_df = batch.frame.groupBy("user_id").agg(
            *alias_columns(n_before=F.lit(0), n_events=F.count("*"))
        )
        earliest_df = top_k_per_group(
            batch.frame, ["user_id"], arrival_order, min_ratings
        ).select(
            "user_id", F.array(F.struct(*arrival_order, "rated_at")).alias("earliest")
        )
        increments_df = counts_df.unionByName(earliest_df, allowMissingColumns=True)
        merge_exprs = [
            *totals("n_before", "n_events"),
            earliest_events.alias("earliest"),
        ]
        progress_table.accumulate(version, increments_df, *merge_exprs)

    job.run(job.events(), update_progress)
    ratings_needed = min_ratings - F.col("n_before")
    exit_event = F.element_at("earliest", ratings_needed.cast("int"))
    return (
        progress_table.read()
        .where(ratings_needed.between(1, F.col("n_events")))
        .select(
            "user_id",
            "n_before",
            (F.col("n_before") + F.col("n_events")).alias("n_after"),
            *alias_columns(
                event_id=exit_event["event_id"], rated_at=exit_event["rated_at"]
            ),
        )
    )
