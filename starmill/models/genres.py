"""Cold-start handling for unrated movies, based on the Jaccard similarity of their genres.

Movies with the same genres are interchangeable here, so results are computed once per genre set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.aggregates import alias_columns, total
from starmill.functions.numbers import double
from starmill.limits import shuffle_partition_count
from starmill.operators.catalog import movie_genres
from starmill.operators.joins import Lookup, repartition_by_row_count
from starmill.operators.ranking import top_k_per_group


def find_genre_proxies(movies: DataFrame, train: DataFrame, k: int) -> DataFrame:
    """Find the ``k`` rated movies most similar in genre to each unrated catalog movie.

    Ties are broken by rating count, descending.
    """
    counts = train.groupBy("movie_id").agg(F.count("*").alias("num_ratings"))
    with_counts = movie_genres(movies).join(counts, "movie_id", "left")
    catalog = Lookup.staged(with_counts, "movie_id").where(F.size("genres") > 0)
    unrated = catalog.frame.where(F.isnull("num_ratings")).drop("num_ratings")
    rated = catalog.frame.where(F.isnotnull("num_ratings"))
    most_rated = top_k_per_group(
        rated, ["genres"], [F.desc("num_ratings"), "movie_id"], k
    )

    movie_list = F.collect_list(
        F.struct(F.col("movie_id").alias("similar_id"), "num_ratings")
    )
    set_id = F.monotonically_increasing_id()
    rated_sets = Lookup.staged(
        most_rated.groupBy("genres")
        .agg(movie_list.alias("leaders"))
        .withColumn("offer", set_id),
        "offer",
    )
    genre = F.explode("genres").alias("genre")
    size = F.size("genres")
    genre_index = Lookup.of(
        rated_sets.frame.select("offer", size.alias("offer_size"), genre), "genre"
    )
    # Partition by genre set so overlaps are counted and ranked without another shuffle.
    query_sets = (
        unrated.select("genres")
        .distinct()
        .repartition(shuffle_partition_count(unrated.sparkSession), "genres")
    )
    matches = genre_index.join(query_sets.select("genres", genre)).groupBy(
        "genres", "offer", "offer_size"
    )
    jaccard = F.count("*") / (size + F.col("offer_size") - F.count("*"))
    similarity_rank = F.rank().over(
        Window.partitionBy("genres").orderBy(F.desc("jaccard"))
    )
    ranked = matches.agg(jaccard.alias("jaccard")).withColumn("rank", similarity_rank)
    top_sets = ranked.where(F.col("rank") <= k)
    candidates = (
        rated_sets.select("leaders")
        .join(top_sets)
        .select("genres", "jaccard", F.inline("leaders"))
    )
    order_by = [F.desc("jaccard"), F.desc("num_ratings"), "similar_id"]
    proxies = Lookup.staged(
        top_k_per_group(candidates, ["genres"], order_by, k), "genres"
    )
    return proxies.join(unrated).select("movie_id", "place", "similar_id", "jaccard")


def predict_new_movies(
    train: DataFrame, test: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return test rows for movies absent from ``train``, with a ``prediction`` and its ``basis``.

    The prediction is the mean of the user's training ratings weighted by genre similarity, falling
    back to the global training mean.
    """
    genres = Lookup.of(movie_genres(movies), "movie_id")
    rating_aggs = alias_columns(n=F.count("*"), stars=F.sum("rating"))
    metrics = {"mean": F.sum("stars") / F.sum("n"), "rows": total("n")}
    train_stats = Lookup.staged(
        train.groupBy("movie_id").agg(*rating_aggs), "movie_id", **metrics
    )
    cold_start = Lookup.staged(
        genres.join(train_stats.select().join(test, "anti"), "left")
    )
    # Partition both sides by user once, so the aggregations and join need no further shuffle.
    n_rows = train_stats.measures["rows"] + cold_start.n_rows
    queries = repartition_by_row_count(
        cold_start.frame.select("user_id", "genres"), n_rows, "user_id"
    ).distinct()
    user_profiles = (
        genres.select(F.col("genres").alias("rated_genres"))
        .join(cold_start.distinct("user_id").members_in_parts(train, n_rows))
        .groupBy("user_id", "rated_genres")
        .agg(*rating_aggs)
    )
    n_shared = F.size(F.array_intersect("genres", "rated_genres"))
    jaccard = F.try_divide(
        n_shared, F.size("genres") + F.size("rated_genres") - n_shared
    )
    weight = F.col("overlap")
    weighted_mean = F.try_divide(
        F.sum(weight * F.col("stars")), F.sum(weight * F.col("n"))
    )
    estimates = (
        user_profiles.join(queries.hint("merge"), "user_id")
        .withColumn("overlap", jaccard)
        .groupBy("user_id", "genres")
        .agg(weighted_mean.alias("estimate"))
    )
    with_estimates = Lookup.staged(estimates, "user_id", "genres").join(
        cold_start.frame, "left"
    )
    return with_estimates.select(
        *test.columns,
        F.ifnull("estimate", double(train_stats.measures["mean"])).alias("prediction"),
        F.when(F.isnull("estimate"), "global_mean").otherwise("genre").alias("basis"),
    )
