"""Movie catalogue and rating jobs (``movie_feed.line``: ``id::title (year)::genre|genre``;
``ratings``: movie, uid, rate, ts).

Ratings are reduced to one row per movie before they meet the catalogue, so the join
moves one row per movie; popular movies are handled by partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.records import movie_genres, parse_movie_lines
from quarry.operators.layout import cluster_by_size
from quarry.operators.ordering import top_n_per_group
from quarry.sources.tables import load_table

VALID_MOVIES_CTE = r"""
movie_fields AS (SELECT string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), '::') AS f FROM movie_feed),
movies AS (SELECT CAST(f[1] AS BIGINT) AS id, f[2] AS title, f[3] AS genres FROM movie_fields
           WHERE len(f) = 3 AND regexp_full_match(f[1], '[0-9]{1,18}')),
movie_genres AS (SELECT id, g AS genre FROM movies, unnest(string_split(genres, '|')) AS t(g) WHERE g <> '')
"""


def movie_genres_flat(movie_feed: DataFrame) -> DataFrame:
    """One (id, genre) row per genre of every valid catalogue line."""
    return movie_genres(parse_movie_lines(movie_feed))


def movie_genres_flat_job(spark, data_dir):
    return movie_genres_flat(load_table(spark, data_dir, "movie_feed"))


MOVIE_GENRES_FLAT_SQL = "WITH " + VALID_MOVIES_CTE + "SELECT id, genre FROM movie_genres"


def user_low_ratings(ratings: DataFrame, uid: int = 1, below: int = 6) -> DataFrame:
    """One user's ratings with rate < ``below``, highest rate first."""
    return (
        ratings.where((F.col("uid") == uid) & (F.col("rate") < below))
        .select("movie", "uid", "rate")
        .orderBy(F.col("rate").desc())
    )


def user_low_ratings_job(spark, data_dir):
    return user_low_ratings(load_table(spark, data_dir, "ratings"))


USER_LOW_RATINGS_SQL = "SELECT movie, uid, rate FROM ratings WHERE uid = 1 AND rate < 6 ORDER BY rate DESC"


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per movie: number of non-null rates and their mean."""
    return ratings.groupBy("movie").agg(F.count("rate").alias("ratings"), F.avg("rate").alias("avg_rate"))


def movie_rating_stats_job(spark, data_dir):
    return movie_rating_stats(load_table(spark, data_dir, "ratings"))


MOVIE_RATING_STATS_SQL = """
SELECT movie, CAST(count(rate) AS BIGINT) AS ratings, avg(rate) AS avg_rate FROM ratings GROUP BY movie
"""


def top_movies_per_genre(movie_feed: DataFrame, ratings: DataFrame, n: int = 3, min_ratings: int = 20) -> DataFrame:
    """The ``n`` best-rated movies per genre among movies with ``min_ratings`` ratings.

    Order: mean rate descending, number of ratings descending, id ascending.
    """
    genres = movie_genres_flat(movie_feed).distinct()
    stats = (
        ratings.where(F.col("rate").isNotNull())
        .groupBy("movie")
        .agg(F.count("*").alias("ratings"), F.avg("rate").alias("avg_rate"))
        .where(F.col("ratings") >= min_ratings)
    )
    joined = genres.join(stats, stats["movie"] == genres["id"].cast("string"))
    ranked = top_n_per_group(
        joined, ["genre"], [F.col("avg_rate").desc(), F.col("ratings").desc(), F.col("id")], n
    )
    return ranked.select("genre", "position", "id", "avg_rate", "ratings")


def top_movies_per_genre_job(spark, data_dir):
    return top_movies_per_genre(load_table(spark, data_dir, "movie_feed"), load_table(spark, data_dir, "ratings"))


TOP_MOVIES_PER_GENRE_SQL = "WITH " + VALID_MOVIES_CTE + """,
g AS (SELECT DISTINCT id, genre FROM movie_genres),
r AS (SELECT movie, count(rate) AS n, avg(rate) AS a FROM ratings WHERE rate IS NOT NULL GROUP BY movie),
j AS (SELECT g.genre, g.id, r.a AS avg_rate, r.n AS ratings FROM g JOIN r ON r.movie = CAST(g.id AS VARCHAR)
      WHERE r.n >= 20)
SELECT genre, CAST(position AS INTEGER) AS position, id, avg_rate, CAST(ratings AS BIGINT) AS ratings FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY avg_rate DESC, ratings DESC, id) AS position FROM j)
WHERE position <= 3
"""


def liked_together(likes: DataFrame, block: int = 256, first: int | None = None) -> DataFrame:
    """``movie, other_movie, shared``: how many users have both, for ``movie < other_movie``.

    ``likes(uid, movie)`` has distinct rows.  A user's movies are dealt out in blocks of about
    ``block``, and each two blocks of a user meet in a row of their own, so a user with very
    many movies is spread over many tasks.

    With ``first``, pairs may be missing that are not among the ``first`` of either movie (by
    ``shared``, then title); the counts given are exact.  That spares most pairs of very active
    users: a user who is one of the two most active fans of both movies is not paired up but
    counted by comparing these fans.  Pairs with no other user in common are then needed only
    for the first titles that have the same fans.
    """
    if first is None:
        marked = likes.withColumn("fans", F.slice(F.array("uid"), 1, 0))
    else:
        active = likes.join(likes.groupBy("uid").agg(F.count("*").alias("size")), "uid")
        fans = top_n_per_group(active, ["movie"], [F.col("size").desc(), F.col("uid")], 2).groupBy("movie").agg(
            F.sort_array(F.collect_list("uid")).alias("fans"))
        marked = likes.join(fans, "movie")
    marked = marked.withColumn("fan", F.expr("array_contains(fans, uid)"))
    sizes = marked.groupBy("uid", "fan").agg(F.ceil(F.count("*") / block).alias("blocks"))
    dealt = marked.join(sizes, ["uid", "fan"]).withColumn("block", F.pmod(F.xxhash64("movie"), "blocks"))
    lists = dealt.groupBy("uid", "fan", "block").agg(F.collect_list(F.struct("movie", "fans")).alias("movies"))
    others = lists.where("not fan").select("uid", F.col("block").alias("other_block"), F.col("movies").alias("others"))
    met = lists.join(others, "uid").where("fan or block <= other_block")
    rows = met.agg(F.sum(F.size("movies").cast("long") * F.size("others"))).first()[0] or 0
    pairs = (
        cluster_by_size(met, rows, "uid", "fan", "block", "other_block")
        .select("others", F.expr("not fan and block = other_block").alias("same"), F.explode("movies").alias("a"))
        .select("a", "same", F.explode("others").alias("b")).where("not same or a.movie < b.movie")
        .select("a", "b", F.lit(1).alias("users"))
    )
    if first is not None:
        # A group has the movies with one fan, or with both fans, in common.
        groups = F.array_distinct(F.concat(F.transform("fans", lambda u: F.array(u)), F.array("fans")))
        grouped = fans.select(F.struct("movie", "fans").alias("a"), F.explode(groups).alias("group"))
        heads = top_n_per_group(grouped, ["group"], [F.col("a.movie")], first + 1).select("group", F.col("a").alias("b"))
        pairs = pairs.unionByName(grouped.join(heads, "group").where("a.movie <> b.movie").select("a", "b", F.lit(0).alias("users")))
    common = " + ".join(f"coalesce(cast(array_contains(b.fans, get(a.fans, {i})) as int), 0)" for i in range(2))
    flat = pairs.select(
        F.least("a.movie", "b.movie").alias("movie"), F.greatest("a.movie", "b.movie").alias("other_movie"),
        "users", F.expr(common).alias("fans"),
    )
    return cluster_by_size(flat, rows, "movie", "other_movie").groupBy("movie", "other_movie").agg(
        (F.sum("users") + F.max("fans")).alias("shared"))


def similar_movies(ratings: DataFrame, min_rate: int = 4, n: int = 5, block: int = 256) -> DataFrame:
    """For each movie the ``n`` others that most of its friends like too.

    A user likes a movie that they rated ``min_rate`` or better at least once.
    """
    likes = ratings.where((F.col("rate") >= min_rate) & F.col("uid").isNotNull() & F.col("movie").isNotNull())
    counts = liked_together(likes.select("uid", "movie").distinct(), block, n)
    # Both directions of a pair come from one pass over the counts.
    sides = F.array(F.struct("movie", "other_movie"), F.struct(F.col("other_movie").alias("movie"), F.col("movie").alias("other_movie")))
    both = counts.select(F.explode(sides).alias("side"), "shared").select("side.*", "shared")
    ranked = top_n_per_group(both, ["movie"], [F.col("shared").desc(), F.col("other_movie")], n)
    return ranked.select("movie", "position", "other_movie", "shared")


def similar_movies_job(spark, data_dir):
    return similar_movies(load_table(spark, data_dir, "ratings"))


SIMILAR_MOVIES_SQL = """
WITH likes AS (SELECT DISTINCT movie, uid FROM ratings WHERE rate >= 4),
pairs AS (SELECT a.movie, b.movie AS other_movie, count(*) AS shared
          FROM likes a JOIN likes b ON a.uid = b.uid AND a.movie <> b.movie GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY movie ORDER BY shared DESC, other_movie) AS position FROM pairs)
SELECT movie, CAST(position AS INTEGER) AS position, other_movie, shared FROM ranked WHERE position <= 5
"""
