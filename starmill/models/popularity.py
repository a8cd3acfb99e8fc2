"""Popularity-based movie rankings and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.config import Decay, to_epoch_seconds
from starmill.functions.aggregates import alias_columns
from starmill.functions.ratings import decay_weight
from starmill.operators.joins import Lookup
from starmill.operators.ranking import top_k_per_group, with_row_index

_BITS_PER_WORD = 64
# Decayed counts are treated as tied when equal to this many decimal places.
_COUNT_DECIMALS = 6


def recommend(train: DataFrame, k: int) -> DataFrame:
    """Recommend each user's ``k`` most-rated unseen movies.

    Returns ``user_id``, ``place``, ``movie_id`` and ``num_ratings``.
    """
    counts = train.groupBy("movie_id").agg(F.count("*").alias("num_ratings"))
    ranked = with_row_index(counts, [F.desc("num_ratings"), "movie_id"], "position")
    popularity = Lookup.of(ranked, "movie_id")
    seen = popularity.select("position").join(train)
    top_k = _top_unseen_positions(seen, k, popularity.n_rows)
    return (
        popularity.keyed_by("position")
        .join(top_k)
        .select("user_id", "place", *counts.columns)
    )


def _top_unseen_positions(seen: DataFrame, k: int, n_positions: int) -> DataFrame:
    """Return each user's first ``k`` ranking positions that are not in ``seen``.

    Seen positions are stored in a bitmap of 64-bit words to avoid collecting a user's history. A
    user with n rows has at least k unseen positions among the first n + k, so only those words are
    scanned. If fewer than k movies are unseen, trailing positions fall past the end of the ranking.
    """
    position, word = F.col("position"), F.col("word")
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (position % _BITS_PER_WORD).cast("int")
    )
    seen_bits = seen.select(
        "user_id", *alias_columns(word=F.floor(position / _BITS_PER_WORD), bits=mask)
    )

    max_position = F.least(F.count("*") + k, F.lit(n_positions)) - 1
    bounds = seen.groupBy("user_id").agg(
        F.floor(max_position / _BITS_PER_WORD).alias("last")
    )
    word_index = F.explode(F.sequence(F.lit(0), "last"))
    words_to_scan = bounds.select(
        "user_id", *alias_columns(word=word_index, searched=F.lit(True))
    )

    bitmaps = (
        seen_bits.unionByName(words_to_scan, allowMissingColumns=True)
        .groupBy("user_id", "word")
        .agg(
            *alias_columns(
                bits=F.ifnull(F.bit_or("bits"), F.lit(0)), searched=F.max("searched")
            )
        )
        .where("searched")
    )
    offsets = F.sequence(F.lit(0), F.lit(_BITS_PER_WORD - 1))
    unset_offsets = F.slice(
        F.filter(offsets, lambda offset: F.getbit("bits", offset) == 0), 1, k
    )
    unseen = bitmaps.withColumn("offset", F.explode(unset_offsets)).select(
        "user_id", (word * _BITS_PER_WORD + F.col("offset")).alias("position")
    )
    return top_k_per_group(unseen, ["user_id"], ["position"], k)


def rank_by_decayed_popularity(ratings: DataFrame, decay: Decay) -> DataFrame:
    """Return each movie's raw and time-decayed rating counts, with a 1-based rank for each."""
    counts = (
        ratings.where(F.col("rated_at") <= to_epoch_seconds(decay.as_of))
        .groupBy("movie_id")
        .agg(
            *alias_columns(
                num_ratings=F.count("*"), decayed_count=F.sum(decay_weight(decay))
            )
        )
    )
    scores = {
        "plain_place": F.col("num_ratings").cast("double"),
        "decayed_place": F.round("decayed_count", _COUNT_DECIMALS),
    }
    unpivoted = counts.withColumns(scores).unpivot(
        counts.columns, list(scores), "chart", "merit"
    )
    ranked = with_row_index(
        unpivoted, [F.desc("merit"), "movie_id"], "position", within="chart"
    )
    rank_aggs = {
        name: F.max(F.when(F.col("chart") == name, F.col("position") + 1))
        for name in scores
    }
    count_aggs = {name: F.max(name) for name in ("num_ratings", "decayed_count")}
    return ranked.groupBy("movie_id").agg(*alias_columns(**count_aggs, **rank_aggs))
