"""Enrich and aggregate ratings using movie metadata: titles, release years, genres and tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.aggregates import alias_columns, total
from starmill.functions.numbers import share
from starmill.functions.ratings import PAIR_KEYS
from starmill.functions.text import parse_genres, normalize_tag, extract_release_year
from starmill.operators.cleaning import current_ratings
from starmill.operators.joins import Lookup
from starmill.operators.ranking import top_k_per_group
from starmill.workspace import stage

UNKNOWN_DECADE = -1


def with_movie_details(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add the catalog columns to ratings, dropping ratings of movies not in the catalog."""
    return Lookup.of(movies, "movie_id").join(ratings)


def movie_genres(movies: DataFrame) -> DataFrame:
    """Return ``movie_id`` and a sorted, possibly empty, ``genres`` array."""
    return movies.select("movie_id", parse_genres("genres").alias("genres"))


def decade_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute title counts, rating counts and mean rating by release decade."""
    year = extract_release_year("title")
    decade = F.ifnull((F.floor(year / 10) * 10).cast("int"), F.lit(UNKNOWN_DECADE))
    movie_stats = ratings.groupBy("movie_id").agg(
        *alias_columns(n=F.count("*"), stars=F.sum("rating"))
    )
    decade_stats, _, totals = stage(
        movies.select("movie_id", decade.alias("decade"))
        .join(movie_stats, "movie_id", "left")
        .groupBy("decade")
        .agg(
            *alias_columns(
                n_titles=F.count("*"),
                n_rated_titles=F.count("n"),
                n_ratings=total("n"),
                avg_rating=F.sum("stars") / F.sum("n"),
                ratings_per_title=total("n") / F.count("*"),
            )
        ),
        n_ratings=F.sum("n_ratings"),
    )
    return decade_stats.withColumn(
        "rating_share", share("n_ratings", totals["n_ratings"])
    )


def genre_profile(ratings: DataFrame, movies: DataFrame, threshold: float) -> DataFrame:
    """Compute rating, user and movie counts and mean rating by genre.

    ``relevant_share`` is the fraction of ratings at or above ``threshold``.
    """
    genres = Lookup.of(movie_genres(movies), "movie_id")
    genre = F.explode("genres").alias("genre")
    n_relevant = F.count_if(F.col("rating") >= threshold)
    genre_stats = (
        ratings.groupBy("movie_id")
        .agg(*alias_columns(n=F.count("*"), stars=F.sum("rating"), relevant=n_relevant))
        .transform(genres.join)
        .select("*", genre)
        .groupBy("genre")
        .agg(
            *alias_columns(
                n_ratings=F.sum("n"),
                n_movies=F.count("*"),
                avg_rating=F.sum("stars") / F.sum("n"),
                relevant_share=F.sum("relevant") / F.sum("n"),
            )
        )
    )
    user_counts = (
        genres.join(ratings.select(PAIR_KEYS))
        .select("user_id", genre)
        .groupBy("genre")
        .agg(F.count_distinct("user_id").alias("n_users"))
    )
    return genre_stats.join(user_counts, "genre").select(
        "genre", "n_ratings", "n_users", "n_movies", "avg_rating", "relevant_share"
    )


def top_tags(tags: DataFrame, ratings: DataFrame, k: int) -> DataFrame:
    """Return each movie's top ``k`` tags by user count, with those users' mean rating of it."""
    cleaned = tags.dropna(subset=PAIR_KEYS).select(
        *PAIR_KEYS, normalize_tag("tag").alias("tag")
    )
    user_tags = Lookup.staged(cleaned.where(F.col("tag") != "").distinct(), *PAIR_KEYS)
    tagger_ratings = current_ratings(
        user_tags.distinct(*PAIR_KEYS).join(ratings, "semi")
    )
    tag_stats = (
        Lookup.staged(tagger_ratings.select(*PAIR_KEYS, "rating"), *PAIR_KEYS)
        .join(user_tags.frame, "left")
        .groupBy("movie_id", "tag")
        .agg(*alias_columns(n_users=F.count("*"), avg_tagger_rating=F.avg("rating")))
    )
    top_k = top_k_per_group(tag_stats, ["movie_id"], [F.desc("n_users"), "tag"], k)
    return top_k.select("movie_id", "place", "tag", "n_users", "avg_tagger_rating")
