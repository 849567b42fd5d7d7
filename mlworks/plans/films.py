"""Jobs over the film-rating service: viewers, films, genres and rating events.

Rating events are dirty: exact repeats, re-ratings, NULL or out-of-range
values and unknown films. Profiles count each exact repeat once; the model
and ranking jobs work on the clean table of :func:`clean_ratings` (one latest
rating per user and catalog film).
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mlworks.functions.columns import DAY_PARTS, clean_title, extract_year, hour_of_day, time_of_day
from mlworks.functions.sql import register_sql_functions
from mlworks.functions.vectors import cosine
from mlworks.operators.cleaning import impute, sql_query
from mlworks.operators.evaluation import average_precision_at_k_fixed
from mlworks.operators.joins import enrich
from mlworks.operators.patterns import frequent_itemsets
from mlworks.operators.profiling import cardinalities, histogram_fixed, value_counts
from mlworks.operators.ranking import number_rows, top_k, top_k_per_group
from mlworks.operators.sampling import assign_parts, sample_rows
from mlworks.operators.clustering import (centers_of, cluster_exemplars, cluster_with_centers, cosine_graph_clusters,
                                          fit_bisecting_kmeans, fit_gaussian_mixture, fit_kmeans,
                                          mixture_assignments)
from mlworks.operators.evaluation import average_precision_at_k_lists
from mlworks.operators.recommend import OffsetModel, fit_als, fit_offset_als, top_scores
from mlworks.session import shared_path, written_once
from mlworks.sources.tables import read_table

# End of the rating period; film ages are counted up to this year.
RATING_PERIOD_END_YEAR = 2022


# ---------------------------------------------------------------- loading

def viewers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "viewers")


def films(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "films")


def raw_ratings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ratings")


def rating_events(spark: SparkSession, root: str) -> DataFrame:
    """Rating events with exact repeated rows counted once."""
    return raw_ratings(spark, root).distinct()


def clean_ratings(ratings: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rating events into the clean table and a quarantine with reasons.

    A row is unusable when its rating is NULL or outside 1-5 or its film is
    not in the catalog. Exact repeats count once. The clean table keeps one
    row per (user, film): the rating and time of the latest event, the highest
    rating among events at that same time, and ``num_events``. The per-pair
    reduction is a hash aggregate with map-side combining, so a guest account
    that rates one film thousands of times costs one partial row per task.
    """
    known = catalog.select("film_id").distinct().withColumn("__known", F.lit(True))
    events = ratings.distinct().join(known, "film_id", "left")
    reason = (F.when(F.col("rating").isNull(), "rating is null")
              .when((F.col("rating") < 1) | (F.col("rating") > 5), "rating outside 1-5")
              .when(F.col("__known").isNull(), "film not in catalog"))
    tagged = events.withColumn("reason", reason)
    quarantine = tagged.where(F.col("reason").isNotNull()).select(
        "user_id", "film_id", "rating", "rated_at", "reason")
    usable = tagged.where(F.col("reason").isNull())
    return latest_per_pair(usable), quarantine


def _packed_latest():
    # (rated_at, rating) packed into one long so that the latest event, ties
    # to the higher rating, is a plain max and the reduction stays a hash
    # aggregate; usable ratings are 1-5 and fit in the low three bits.
    return F.col("rated_at") * 8 + F.col("rating")


def latest_per_pair(usable: DataFrame, *extra: str) -> DataFrame:
    """One row per (user, film): latest event's rating and time, and the number of events."""
    packed = F.max(_packed_latest()).alias("__latest")
    agg = usable.groupBy(*extra, "user_id", "film_id").agg(packed, F.count(F.lit(1)).alias("num_events"))
    return agg.select(*extra, "user_id", "film_id", F.pmod(F.col("__latest"), F.lit(8)).cast("int").alias("rating"),
                      F.timestamp_seconds(F.floor(F.col("__latest") / 8)).alias("rated_at"), "num_events")


def clean_rating_table(spark: SparkSession, root: str) -> DataFrame:
    """The clean rating table computed from the raw events of ``root``."""
    return clean_ratings(raw_ratings(spark, root), films(spark, root))[0]


def latest_ratings(spark: SparkSession, root: str) -> DataFrame:
    """User, film and rating of the clean rating table.

    Without the number of events, repeated rows need no removal: the latest event is the same.
    """
    usable = (raw_ratings(spark, root).where(F.col("rating").between(1, 5))
              .join(films(spark, root).select("film_id"), "film_id", "left_semi"))
    return latest_per_pair(usable).select("user_id", "film_id", "rating")


# Clean rating table in DuckDB SQL, shared by the statements below.
CLEAN_RATINGS_CTE = """
WITH usable AS (
  SELECT DISTINCT r.* FROM ratings r
  WHERE r.rating BETWEEN 1 AND 5 AND r.film_id IN (SELECT film_id FROM films)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, film_id ORDER BY rated_at DESC, rating DESC) AS rn,
         count(*) OVER (PARTITION BY user_id, film_id) AS n
  FROM usable
),
clean AS (
  SELECT user_id, film_id, rating, to_timestamp(rated_at) AS rated_at, n::BIGINT AS num_events
  FROM ranked WHERE rn = 1
)
"""

CLEAN_RATINGS_SQL = CLEAN_RATINGS_CTE + "SELECT * FROM clean"


# ---------------------------------------------------------------- viewers

def _occupation():
    return F.lower(F.trim(F.col("occupation")))


def occupation_shares(spark: SparkSession, root: str) -> DataFrame:
    """Users per occupation (trimmed, lower-cased; NULL its own group) and their share."""
    v = viewers(spark, root)
    return value_counts(v, _occupation(), name="occupation", count_name="users", share_name="share")


OCCUPATION_SHARES_SQL = """
SELECT lower(trim(occupation)) AS occupation, count(*)::BIGINT AS users,
       count(*) / (SELECT count(*) FROM viewers) AS share
FROM viewers GROUP BY 1
"""


def occupation_index(spark: SparkSession, root: str) -> DataFrame:
    """Dense 0-based index of occupations, most users first, ties alphabetical."""
    counts = (viewers(spark, root).where(F.col("occupation").isNotNull())
              .groupBy(_occupation().alias("occupation")).agg(F.count(F.lit(1)).alias("users")))
    indexed = number_rows(counts, [F.col("users").desc(), F.col("occupation").asc()], "occupation_index")
    return indexed.select("occupation", "occupation_index", "users")


OCCUPATION_INDEX_SQL = """
SELECT occupation, (row_number() OVER (ORDER BY users DESC, occupation) - 1)::INT AS occupation_index, users
FROM (SELECT lower(trim(occupation)) AS occupation, count(*)::BIGINT AS users
      FROM viewers WHERE occupation IS NOT NULL GROUP BY 1)
"""


def viewer_age_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Users per five-year age band [0, 80); unknown ages (NULL, 0) skipped, empty bands kept."""
    v = viewers(spark, root).where(F.col("age") != 0)
    h = histogram_fixed(v, "age", lo=0, hi=80, width=5)
    return h.select(F.col("bin_start").cast("int").alias("band_start"),
                    F.col("bin_end").cast("int").alias("band_end"),
                    F.col("rows").cast("bigint").alias("users"))


VIEWER_AGE_HISTOGRAM_SQL = """
SELECT (b * 5)::INT AS band_start, (b * 5 + 5)::INT AS band_end, count(v.age)::BIGINT AS users
FROM range(16) t(b)
LEFT JOIN viewers v ON v.age IS NOT NULL AND v.age <> 0 AND v.age >= 0 AND v.age < 80
                   AND floor(v.age / 5) = b
GROUP BY b
"""

VIEWER_COLUMNS = ["user_id", "age", "gender", "occupation", "zip_code"]


def viewer_column_cardinalities(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct non-NULL values as stored and NULLs of every viewer column."""
    return cardinalities(viewers(spark, root), VIEWER_COLUMNS)


VIEWER_COLUMN_CARDINALITIES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*)::BIGINT AS rows, count(DISTINCT {c})::BIGINT AS distinct_values, "
    f"(count(*) - count({c}))::BIGINT AS nulls FROM viewers"
    for c in VIEWER_COLUMNS)


def viewer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Users per (gender, occupation) with gender upper-cased and occupation lower-cased."""
    v = viewers(spark, root)
    return (v.groupBy(F.upper(F.trim("gender")).alias("gender"), _occupation().alias("occupation"))
            .agg(F.count(F.lit(1)).alias("users")))


VIEWER_SEGMENTS_SQL = """
SELECT upper(trim(gender)) AS gender, lower(trim(occupation)) AS occupation, count(*)::BIGINT AS users
FROM viewers GROUP BY 1, 2
"""


def viewer_data_profile(spark: SparkSession, root: str) -> DataFrame:
    """Counts of users, genders, occupations and postcodes, and the known-age range and mean."""
    v = viewers(spark, root)
    age = F.when(F.col("age") != 0, F.col("age"))
    return v.agg(
        F.count(F.lit(1)).alias("num_users"),
        F.count_distinct(F.lower(F.trim("gender"))).alias("num_genders"),
        F.count_distinct(_occupation()).alias("num_occupations"),
        F.count_distinct("zip_code").alias("num_zip_codes"),
        F.count(age).alias("known_ages"),
        F.min(age).alias("min_age"), F.max(age).alias("max_age"),
        F.avg(age).alias("mean_age"))


VIEWER_DATA_PROFILE_SQL = """
SELECT count(*)::BIGINT AS num_users,
       count(DISTINCT lower(trim(gender)))::BIGINT AS num_genders,
       count(DISTINCT lower(trim(occupation)))::BIGINT AS num_occupations,
       count(DISTINCT zip_code)::BIGINT AS num_zip_codes,
       count(age) FILTER (WHERE age <> 0)::BIGINT AS known_ages,
       (min(age) FILTER (WHERE age <> 0))::INT AS min_age,
       (max(age) FILTER (WHERE age <> 0))::INT AS max_age,
       avg(age) FILTER (WHERE age <> 0) AS mean_age
FROM viewers
"""


# ---------------------------------------------------------------- films

def _raw_year():
    return extract_year("release_date")


def film_data_profile(spark: SparkSession, root: str) -> DataFrame:
    """Films per release year; films whose date gives no year form the NULL group."""
    return (films(spark, root).groupBy(_raw_year().alias("release_year"))
            .agg(F.count(F.lit(1)).alias("films")))


RAW_YEAR_SQL = ("CASE WHEN regexp_full_match(right(trim(release_date), 4), '[0-9]{4}') "
                "THEN right(trim(release_date), 4)::INT END")

FILM_DATA_PROFILE_SQL = f"""
SELECT {RAW_YEAR_SQL} AS release_year, count(*)::BIGINT AS films FROM films GROUP BY 1
"""


def release_year_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Release year of every film; missing years become the median valid year, rounded half up."""
    f = films(spark, root).select("film_id", _raw_year().alias("raw_year"))
    filled = impute(f, "raw_year", strategy="median", out="release_year", round_to_int=True)
    return filled.select("film_id", "raw_year", F.col("release_year").cast("int"),
                         F.col("raw_year").isNull().alias("imputed"))


RELEASE_YEAR_IMPUTATION_SQL = f"""
WITH y AS (SELECT film_id, {RAW_YEAR_SQL} AS raw_year FROM films),
m AS (SELECT quantile_cont(raw_year, 0.5) AS med FROM y WHERE raw_year IS NOT NULL)
SELECT film_id, raw_year, coalesce(raw_year, round((SELECT med FROM m))::INT)::INT AS release_year,
       raw_year IS NULL AS imputed
FROM y
"""


def film_age_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Films per age in years at the end of the rating period; films without a year left out."""
    f = films(spark, root).select(_raw_year().alias("y")).where(F.col("y").isNotNull())
    return (f.groupBy((F.lit(RATING_PERIOD_END_YEAR) - F.col("y")).cast("int").alias("age"))
            .agg(F.count(F.lit(1)).alias("films")))


FILM_AGE_DISTRIBUTION_SQL = f"""
SELECT ({RATING_PERIOD_END_YEAR} - y)::INT AS age, count(*)::BIGINT AS films
FROM (SELECT {RAW_YEAR_SQL} AS y FROM films) WHERE y IS NOT NULL GROUP BY 1
"""


def film_title_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Titles without the trailing year or other one-word parenthesis, trimmed."""
    return films(spark, root).select("film_id", "title", clean_title("title").alias("clean_title"))


CLEAN_TITLE_SQL = r"trim(regexp_replace(title, '\([^()\s]+\).*$', ''))"

FILM_TITLE_CLEANUP_SQL = f"SELECT film_id, title, {CLEAN_TITLE_SQL} AS clean_title FROM films"


def decode_flags(df: DataFrame, key: str, flags: str, names: DataFrame, index: str = "genre_index",
                 name: str = "name", out: str = "genres") -> DataFrame:
    """Turn a 0/1 flag array into the list of names whose index has flag 1, in index order.

    Set flags become ``(key, index)`` rows that meet the small, size-checked
    name table in a broadcast join; each row keeps at most one entry per name.
    Rows with no set flag get an empty list.
    """
    set_flags = (df.select(key, F.posexplode(flags).alias("__i", "__f"))
                 .where(F.col("__f") == 1)
                 .join(names.select(F.col(index).alias("__i"), F.col(name).alias("__n")),
                       "__i"))
    lists = set_flags.groupBy(key).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("__i", "__n"))), lambda s: s["__n"]).alias(out))
    return (df.join(lists, key, "left")
            .withColumn(out, F.coalesce(F.col(out), F.array().cast("array<string>"))))


def film_genre_names(spark: SparkSession, root: str) -> DataFrame:
    """Each film's genre names in genre order, and how many there are."""
    f = films(spark, root).select("film_id", "genre_flags")
    out = decode_flags(f, "film_id", "genre_flags", read_table(spark, root, "genres"))
    return out.select("film_id", "genres", F.size("genres").cast("int").alias("num_genres"))


FILM_GENRE_NAMES_SQL = """
WITH set_flags AS (
  SELECT f.film_id, u.i - 1 AS genre_index
  FROM films f, unnest(range(1, len(f.genre_flags) + 1)) AS u(i)
  WHERE f.genre_flags[u.i] = 1
),
named AS (SELECT s.film_id, g.genre_index, g.name FROM set_flags s JOIN genres g USING (genre_index))
SELECT f.film_id,
       coalesce(list(n.name ORDER BY n.genre_index) FILTER (WHERE n.name IS NOT NULL), []::VARCHAR[]) AS genres,
       count(n.name)::INT AS num_genres
FROM films f LEFT JOIN named n USING (film_id)
GROUP BY f.film_id
"""


def genre_taste_by_occupation(spark: SparkSession, root: str) -> DataFrame:
    """How much each occupation watches and likes every film genre, against viewers overall.

    A clean rating by a registered user counts once for each genre of its
    film. ``share`` is the genre's part of the occupation's ratings, ``lift``
    that share over the genre's share among all occupations.
    """
    genres = (films(spark, root).select("film_id", F.posexplode("genre_flags").alias("genre_index", "flag")).where("flag = 1")
              .join(read_table(spark, root, "genres"), "genre_index").select("film_id", F.col("name").alias("genre")))
    people = viewers(spark, root).select("user_id", _occupation().alias("occupation"))
    by_user = (latest_ratings(spark, root).join(people, "user_id").join(genres, "film_id")
               .groupBy("occupation", "genre", "user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")))
    taste = by_user.groupBy("occupation", "genre").agg(
        F.sum("n").alias("ratings"), F.count(F.lit(1)).alias("users"), (F.sum("s") / F.sum("n")).alias("mean_rating"))

    def total(*by: str):  # over one row an occupation and genre
        return F.sum("ratings").over(Window.partitionBy(*by))

    return (taste.withColumn("share", F.col("ratings") / total("occupation"))
            .withColumn("lift", F.col("share") * total() / total("genre")))


GENRE_TASTE_BY_OCCUPATION_SQL = CLEAN_RATINGS_CTE + """,
film_genres AS (SELECT f.film_id, g.name AS genre FROM films f JOIN genres g ON f.genre_flags[g.genre_index + 1] = 1),
r AS (SELECT lower(trim(v.occupation)) AS occupation, g.genre, c.user_id, c.rating
      FROM clean c JOIN viewers v USING (user_id) JOIN film_genres g USING (film_id)),
t AS (SELECT occupation, genre, count(*)::BIGINT AS ratings, count(DISTINCT user_id)::BIGINT AS users, avg(rating) AS mean_rating
      FROM r GROUP BY ALL)
SELECT *, ratings / (sum(ratings) OVER (PARTITION BY occupation)) AS share,
       (ratings / (sum(ratings) OVER (PARTITION BY occupation)))
       / ((sum(ratings) OVER (PARTITION BY genre)) / (sum(ratings) OVER ())) AS lift
FROM t
"""


# ---------------------------------------------------------------- rating profiles

def rating_data_profile(spark: SparkSession, root: str) -> DataFrame:
    """Counts, range, mean, median, spread and activity ratios of non-NULL rating events."""
    r = rating_events(spark, root).where(F.col("rating").isNotNull())
    n = F.count(F.lit(1))
    return r.agg(
        n.alias("num_ratings"),
        F.count_distinct("user_id").alias("num_users"),
        F.count_distinct("film_id").alias("num_films"),
        F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"),
        F.avg("rating").alias("mean_rating"),
        F.median("rating").cast("double").alias("median_rating"),
        F.stddev_pop("rating").alias("stddev_rating"),
        F.try_divide(n, F.count_distinct("user_id")).cast("double").alias("ratings_per_user"),
        F.try_divide(n, F.count_distinct("film_id")).cast("double").alias("ratings_per_film"))


RATING_DATA_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL)
SELECT count(*)::BIGINT AS num_ratings, count(DISTINCT user_id)::BIGINT AS num_users,
       count(DISTINCT film_id)::BIGINT AS num_films, min(rating) AS min_rating, max(rating) AS max_rating,
       avg(rating) AS mean_rating, quantile_cont(rating, 0.5)::DOUBLE AS median_rating,
       stddev_pop(rating) AS stddev_rating,
       count(*) / nullif(count(DISTINCT user_id), 0) AS ratings_per_user,
       count(*) / nullif(count(DISTINCT film_id), 0) AS ratings_per_film
FROM r
"""


def rating_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events and share per rating value; NULL ratings left out."""
    r = rating_events(spark, root).where(F.col("rating").isNotNull())
    return value_counts(r, "rating", count_name="ratings", share_name="share")


RATING_VALUE_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL)
SELECT rating, count(*)::BIGINT AS ratings, count(*) / (SELECT count(*) FROM r) AS share FROM r GROUP BY rating
"""


def ratings_per_user_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rating events and distinct films per user, the input to an activity histogram."""
    r = rating_events(spark, root).where(F.col("rating").isNotNull())
    return r.groupBy("user_id").agg(F.count(F.lit(1)).alias("ratings"),
                                    F.count_distinct("film_id").alias("films"))


RATINGS_PER_USER_COUNTS_SQL = """
SELECT user_id, count(*)::BIGINT AS ratings, count(DISTINCT film_id)::BIGINT AS films
FROM (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL) GROUP BY user_id
"""


def rating_hour_of_day(spark: SparkSession, root: str) -> DataFrame:
    """Rating events per UTC hour, all 24 hours present."""
    r = rating_events(spark, root)
    h = histogram_fixed(r.select(hour_of_day("rated_at").alias("hour")), "hour", lo=0, hi=24, width=1)
    return h.select(F.col("bin").cast("int").alias("hour"), F.col("rows").cast("bigint").alias("ratings"))


RATING_HOUR_OF_DAY_SQL = """
WITH r AS (SELECT DISTINCT * FROM ratings)
SELECT h.hour::INT AS hour, count(r.rated_at)::BIGINT AS ratings
FROM range(24) h(hour) LEFT JOIN r ON (floor(r.rated_at / 3600)::BIGINT % 24 + 24) % 24 = h.hour
GROUP BY h.hour
"""


def rating_time_of_day(spark: SparkSession, root: str) -> DataFrame:
    """Rating events per named part of the day (UTC), all five parts present."""
    r = rating_events(spark, root)
    counts = (r.groupBy(time_of_day(hour_of_day("rated_at")).alias("time_of_day"))
              .agg(F.count(F.lit(1)).alias("ratings")))
    parts = spark.createDataFrame([(p,) for p in DAY_PARTS], "time_of_day string")
    return (parts.join(counts, "time_of_day", "left")
            .select("time_of_day", F.coalesce("ratings", F.lit(0)).cast("bigint").alias("ratings")))


TIME_OF_DAY_SQL = """CASE WHEN h >= 7 AND h < 12 THEN 'morning' WHEN h >= 12 AND h < 14 THEN 'lunch'
 WHEN h >= 14 AND h < 18 THEN 'afternoon' WHEN h >= 18 AND h < 23 THEN 'evening' ELSE 'night' END"""

RATING_TIME_OF_DAY_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ratings),
t AS (SELECT {TIME_OF_DAY_SQL} AS time_of_day FROM (SELECT (floor(rated_at / 3600)::BIGINT % 24 + 24) % 24 AS h FROM r))
SELECT p.time_of_day, count(t.time_of_day)::BIGINT AS ratings
FROM (VALUES ('morning'), ('lunch'), ('afternoon'), ('evening'), ('night')) p(time_of_day)
LEFT JOIN t USING (time_of_day) GROUP BY p.time_of_day
"""


def top_films_by_rating_count(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` films with the most non-NULL rating events, with titles and mean rating."""
    r = rating_events(spark, root).where(F.col("rating").isNotNull())
    counts = r.groupBy("film_id").agg(F.count(F.lit(1)).alias("ratings"),
                                      F.avg("rating").alias("mean_rating"))
    best = top_k(counts, [F.col("ratings").desc(), F.col("film_id").asc()], k)
    titled = enrich(best, films(spark, root).select("film_id", "title"), "film_id")
    return titled.select("rank", "film_id", "title", "ratings", "mean_rating")


TOP_FILMS_BY_RATING_COUNT_SQL = """
WITH c AS (SELECT film_id, count(*)::BIGINT AS n, avg(rating) AS m
           FROM (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL) GROUP BY film_id),
t AS (SELECT film_id, n, m, row_number() OVER (ORDER BY n DESC, film_id) AS rank FROM c)
SELECT t.rank::INT AS rank, t.film_id, f.title, t.n AS ratings, t.m AS mean_rating
FROM t LEFT JOIN films f USING (film_id) WHERE t.rank <= 10
"""


def registered_sql_transforms(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog film, via SQL functions: clean title, raw year, events and evening events."""
    register_sql_functions(spark)
    query = """
        WITH r AS (SELECT DISTINCT * FROM {ratings}),
        c AS (SELECT film_id, count(*) AS n,
                     count_if(time_of_day(hour_of_day(rated_at)) = 'evening') AS ev
              FROM r GROUP BY film_id)
        SELECT f.film_id, clean_title(f.title) AS clean_title, release_year(f.release_date) AS release_year,
               coalesce(c.n, 0) AS ratings, coalesce(c.ev, 0) AS evening_ratings
        FROM {films} f LEFT JOIN c ON f.film_id = c.film_id
    """
    return sql_query(spark, query, ratings=raw_ratings(spark, root), films=films(spark, root))


REGISTERED_SQL_TRANSFORMS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ratings),
c AS (SELECT film_id, count(*) AS n,
             count(*) FILTER (WHERE (floor(rated_at / 3600)::BIGINT % 24 + 24) % 24 BETWEEN 18 AND 22) AS ev
      FROM r GROUP BY film_id)
SELECT f.film_id, {CLEAN_TITLE_SQL.replace('title', 'f.title')} AS clean_title,
       {RAW_YEAR_SQL.replace('release_date', 'f.release_date')} AS release_year,
       coalesce(c.n, 0)::BIGINT AS ratings, coalesce(c.ev, 0)::BIGINT AS evening_ratings
FROM films f LEFT JOIN c USING (film_id)
"""


# ---------------------------------------------------------------- clean-table jobs

def ratings_sample(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """About a tenth of the clean ratings, each kept by a seeded draw on its (user, film) key."""
    clean = clean_rating_table(spark, root)
    return sample_rows(clean, fraction, seed=seed, key=["user_id", "film_id"]).select(
        "user_id", "film_id", "rating", "rated_at")


def ratings_keyed_split(spark: SparkSession, root: str, seed: int = 12345) -> DataFrame:
    """Clean ratings labelled train/test 80/20 by a hash of (user, film) and the seed."""
    clean = clean_rating_table(spark, root)
    return assign_parts(clean, [0.8, 0.2], ["train", "test"], seed, ["user_id", "film_id"]).select(
        "user_id", "film_id", "rating", "part")


def user_top_rated_films(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each user's ``k`` best-rated films (rating, then latest, then smaller id) with titles."""
    clean = clean_rating_table(spark, root)
    order = [F.col("rating").desc(), F.col("rated_at").desc(), F.col("film_id").asc()]
    best = top_k_per_group(clean, ["user_id"], order, k)
    titled = enrich(best, films(spark, root).select("film_id", "title"), "film_id")
    return titled.select("user_id", "rank", "film_id", "title", "rating")


USER_TOP_RATED_FILMS_SQL = CLEAN_RATINGS_CTE + """
SELECT * FROM (
  SELECT c.user_id,
         row_number() OVER (PARTITION BY c.user_id ORDER BY c.rating DESC, c.rated_at DESC, c.film_id)::INT AS rank,
         c.film_id, f.title, c.rating
  FROM clean c JOIN films f USING (film_id)
) WHERE rank <= 10
"""


def top_item_baskets(ranked: DataFrame, user: str = "user_id", item: str = "film_id") -> DataFrame:
    """One sorted, duplicate-free basket per user from already ranked rows (at most k each)."""
    return (ranked.groupBy(user)
            .agg(F.array_sort(F.collect_set(item)).alias("basket"))
            .withColumn("size", F.size("basket").cast("int")))


def user_film_baskets(spark: SparkSession, root: str) -> DataFrame:
    """A basket of each user's ten best-rated films, for itemset mining."""
    return top_item_baskets(user_top_rated_films(spark, root))


USER_FILM_BASKETS_SQL = f"""
WITH top AS ({USER_TOP_RATED_FILMS_SQL})
SELECT user_id, list_sort(list(DISTINCT film_id)) AS basket, count(DISTINCT film_id)::INT AS size
FROM top GROUP BY user_id
"""


def frequent_film_sets(spark: SparkSession, root: str, min_support: float = 0.1) -> DataFrame:
    """Sets of films found together in at least ``min_support`` of users' top-rated baskets."""
    return frequent_itemsets(user_film_baskets(spark, root), "basket", min_support)


def popularity_ap_at_10(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per user, average precision at ``k`` of the globally most-rated films against their films."""
    clean = clean_rating_table(spark, root).select("user_id", "film_id")
    counts = clean.groupBy("film_id").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_k(counts, [F.col("n").desc(), F.col("film_id").asc()], k).select("film_id", "rank")
    return average_precision_at_k_fixed(clean, ranked, "user_id", "film_id", "rank", k)


def popularity_map_at_10(spark: SparkSession, root: str) -> DataFrame:
    """Per-user AP@10 of the popularity list (the mean is in :func:`popularity_map_summary`)."""
    return popularity_ap_at_10(spark, root).withColumnRenamed("ap", "ap_at_10")


def popularity_map_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean over users of the popularity list's AP@10."""
    return popularity_map_at_10(spark, root).agg(F.avg("ap_at_10").alias("map_at_10"))


POPULARITY_MAP_AT_10_SQL = CLEAN_RATINGS_CTE + """,
cnt AS (SELECT film_id, count(*) AS n FROM clean GROUP BY film_id),
top AS (SELECT film_id, row_number() OVER (ORDER BY n DESC, film_id) AS pos FROM cnt),
hits AS (SELECT c.user_id, t.pos FROM clean c JOIN top t USING (film_id) WHERE t.pos <= 10),
prec AS (SELECT user_id, count(*) OVER (PARTITION BY user_id ORDER BY pos) / pos AS p FROM hits),
act AS (SELECT user_id, count(*) AS n FROM clean GROUP BY user_id)
SELECT a.user_id, coalesce(sum(p.p), 0) / least(a.n, 10) AS ap_at_10
FROM act a LEFT JOIN prec p USING (user_id) GROUP BY a.user_id, a.n
"""


def implicit_weighted_rmse(spark: SparkSession, root: str, alpha: float = 1.0) -> DataFrame:
    """Confidence-weighted RMSE of film-mean/5 against rating preferences.

    Because the stand-in prediction is constant per film, the weighted sum
    expands into per-film sums; one grouped aggregate replaces a join of every
    rating with its film's mean, so a blockbuster film is no skewed join key.
    """
    clean = clean_rating_table(spark, root)
    c = F.lit(1.0) + F.lit(alpha) * F.abs(F.col("rating"))
    pref = F.when(F.col("rating") > 0, 1.0).otherwise(0.0)
    per_film = clean.groupBy("film_id").agg(
        (F.avg("rating") / 5.0).alias("p"),
        F.sum(c).alias("sc"), F.sum(c * pref).alias("scp"), F.sum(c * pref * pref).alias("scpp"))
    err = F.col("scpp") - 2 * F.col("p") * F.col("scp") + F.col("p") * F.col("p") * F.col("sc")
    return per_film.agg(F.sqrt(F.sum(err) / F.sum("sc")).alias("rmse"))


IMPLICIT_WEIGHTED_RMSE_SQL = CLEAN_RATINGS_CTE + """,
fm AS (SELECT film_id, avg(rating) / 5.0 AS p FROM clean GROUP BY film_id)
SELECT sqrt(sum((1 + abs(rating)) * power((CASE WHEN rating > 0 THEN 1 ELSE 0 END) - p, 2))
            / sum(1 + abs(rating))) AS rmse
FROM clean JOIN fm USING (film_id)
"""


def rating_profiles(clean: DataFrame) -> DataFrame:
    """Per film: the 5-vector of its counts of ratings 1-5 and its number of ratings."""
    counts = [F.count_if(F.col("rating") == v).cast("double") for v in range(1, 6)]
    return clean.groupBy("film_id").agg(F.array(*counts).alias("profile"),
                                        F.count(F.lit(1)).alias("n"))


def similar_items(vectors: DataFrame, queries: DataFrame, key: str, vec: str, k: int = 10,
                  include_self: bool = False, digits: int = 12) -> DataFrame:
    """For each query row, the ``k`` rows with the highest cosine to it.

    The query set is small and bounded by the caller; it is folded into one
    array (a scalar subquery) that every candidate row scores against, so the
    work is linear in the candidates and needs no join. Cosines are rounded to
    ``digits`` places before ranking so float noise cannot reorder ties, which
    go to the smaller key.
    """
    qarr = queries.agg(F.collect_list(F.struct(F.col(key).alias("q"), F.col(vec).alias("qv")))).scalar()
    pairs = vectors.select(F.col(key).alias("similar"), F.col(vec).alias("v"),
                           F.explode(qarr).alias("query"))
    scored = pairs.select(F.col("query.q").alias(key), "similar",
                          cosine(F.col("query.qv"), F.col("v")).alias("cosine"))
    if not include_self:
        scored = scored.where(F.col(key) != F.col("similar"))
    order = [F.round("cosine", digits).desc_nulls_last(), F.col("similar").asc()]
    return top_k_per_group(scored, [key], order, k)


def similar_films_by_rating_profile(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For each of the 10 most-rated films, the ``k`` films with the most similar rating profile."""
    clean = clean_rating_table(spark, root)
    profiles = rating_profiles(clean)
    queries = profiles.orderBy(F.col("n").desc(), F.col("film_id").asc()).limit(10)
    best = similar_items(profiles, queries, "film_id", "profile", k)
    return best.select("film_id", "rank", F.col("similar").alias("similar_film_id"), "cosine")


SIMILAR_FILMS_BY_RATING_PROFILE_SQL = CLEAN_RATINGS_CTE + """,
prof AS (
  SELECT film_id, count(*) AS n,
         count(*) FILTER (WHERE rating = 1)::DOUBLE AS c1, count(*) FILTER (WHERE rating = 2)::DOUBLE AS c2,
         count(*) FILTER (WHERE rating = 3)::DOUBLE AS c3, count(*) FILTER (WHERE rating = 4)::DOUBLE AS c4,
         count(*) FILTER (WHERE rating = 5)::DOUBLE AS c5
  FROM clean GROUP BY film_id
),
q AS (SELECT * FROM prof ORDER BY n DESC, film_id LIMIT 10),
pairs AS (
  SELECT q.film_id, p.film_id AS similar_film_id,
         (q.c1*p.c1 + q.c2*p.c2 + q.c3*p.c3 + q.c4*p.c4 + q.c5*p.c5)
         / (sqrt(q.c1*q.c1 + q.c2*q.c2 + q.c3*q.c3 + q.c4*q.c4 + q.c5*q.c5)
            * sqrt(p.c1*p.c1 + p.c2*p.c2 + p.c3*p.c3 + p.c4*p.c4 + p.c5*p.c5)) AS cosine
  FROM q JOIN prof p ON p.film_id <> q.film_id
)
SELECT film_id, rank, similar_film_id, cosine FROM (
  SELECT *, row_number() OVER (PARTITION BY film_id ORDER BY round(cosine, 12) DESC, similar_film_id)::INT AS rank
  FROM pairs
) WHERE rank <= 10
"""


# ---------------------------------------------------------------- clean table store

def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def merge_rating_batch(spark: SparkSession, batch: DataFrame, catalog: DataFrame, store: str) -> DataFrame:
    """Merge a batch of raw rating events into ``store``; returns the clean table as it stands then.

    The batch's distinct usable events are appended to ``events``, unusable
    ones not seen before to ``quarantine`` with their reason. Files of earlier
    batches stay as they are, so a merge costs what its batch costs; events
    are matched up when the table is read. A rerun changes nothing, and
    batches can come in any order.
    """
    usable = (batch.distinct().where(F.col("rating").between(1, 5))
              .join(catalog.select("film_id").distinct(), "film_id", "left_semi"))
    usable.select("user_id", "film_id", "rating", "rated_at").write.mode("append").parquet(f"{store}/events")
    bad = clean_ratings(batch, catalog)[1]
    if _exists(spark, f"{store}/quarantine"):
        seen = spark.read.schema(bad.schema).parquet(f"{store}/quarantine").alias("seen")
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"seen.{c}")) for c in bad.columns]
        bad = bad.alias("new").join(seen, reduce(and_, same), "left_anti")
    bad.write.mode("append").parquet(f"{store}/quarantine")
    return stored_ratings(spark, store)


def stored_ratings(spark: SparkSession, store: str) -> DataFrame:
    """The clean table of a store: the newest event of each (user, film), events merged twice counted once."""
    return latest_per_pair(spark.read.parquet(f"{store}/events").distinct())


def compact_rating_store(spark: SparkSession, store: str, target: str) -> None:
    """Write ``store`` without repeated events and small files to the new folder ``target``."""
    for table in ("events", "quarantine"):
        spark.read.parquet(f"{store}/{table}").distinct().write.parquet(f"{target}/{table}")


def ratings_clean_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the raw rating events into a fresh store, write its clean table and return it."""
    store = shared_path(spark, "ratings_clean_load", fresh=True)
    clean = merge_rating_batch(spark, raw_ratings(spark, root), films(spark, root), store)
    return written_once(clean, "ratings_clean_load", "clean")


# ---------------------------------------------------------------- models on the clean table

def _titles(spark: SparkSession, root: str) -> DataFrame:
    return films(spark, root).select("film_id", "title")


def film_recommendations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Ten best-scored films for every user from explicit ALS (rank 50, 10 iterations, λ 0.01) with offsets.

    Also writes the factor tables and a held-out report (RMSE against the
    film-mean baseline on a hashed fifth of the pairs, and MAP@10).
    """
    clean = written_once(latest_ratings(spark, root), "film_recommendations", "ratings")
    report, model = recommendation_report(clean, k)
    report.write.parquet(shared_path(spark, "film_recommendations", "report", fresh=True))
    return fit_offset_als(clean, user_shrink=model.user_shrink, weight=model.weight).recommend_all(k)


def recommendation_report(clean: DataFrame, k: int = 10) -> tuple[DataFrame, OffsetModel]:
    """Held-out RMSE of ALS and of the film-mean baseline on the same pairs and MAP@k of the ALS lists; the model."""
    parts = assign_parts(clean, [0.8, 0.2], ["train", "test"], 12345, ["user_id", "film_id"])
    train = parts.where(F.col("part") == "train").drop("part")
    test = parts.where(F.col("part") == "test").drop("part")
    model = fit_offset_als(train)
    means = train.groupBy("film_id").agg(F.avg("rating").alias("m"))
    rmse, base = model.predict(test).join(means, "film_id").agg(*[
        F.sqrt(F.avg(F.pow(F.col(guess) - F.col("rating"), 2))) for guess in ("prediction", "m")]).first()
    ap = average_precision_at_k_lists(test, model.recommend_all(k), "user_id", "film_id", "rank", k)
    map_k = ap.agg(F.avg("ap")).first()[0]
    return clean.sparkSession.createDataFrame(
        [(rmse, base, map_k)], "heldout_rmse double, film_mean_rmse double, map_at_10 double"), model


def similar_films_by_factors(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For every film, the ``k`` films whose learned rating factors have the highest cosine to its own."""
    clean = latest_ratings(spark, root)
    learned = written_once(fit_als(clean, rank=50, max_iter=10, reg=0.01).item_factors()
                           .select("film_id", F.col("features").cast("array<double>").alias("factor")), "film_factors")
    length = F.sqrt(F.aggregate("factor", F.lit(0.0), lambda s, x: s + x * x))
    unit = learned.withColumn("length", length).where("length > 0").select(
        "film_id", F.transform("factor", lambda x: x / F.col("length")).alias("features"))
    near = top_scores(unit, unit.withColumnRenamed("film_id", "similar_film_id"), "film_id", "similar_film_id", k + 1)
    other = learned.select(F.col("film_id").alias("similar_film_id"), F.col("factor").alias("__other"))
    pairs = (near.where("film_id != similar_film_id").select("film_id", "similar_film_id")
             .join(learned, "film_id").join(other, "similar_film_id")
             .withColumn("cosine", F.greatest(F.least(cosine(F.col("factor"), F.col("__other")), F.lit(1.0)), F.lit(-1.0))))
    best = top_k_per_group(pairs, ["film_id"], [F.desc("cosine"), F.asc("similar_film_id")], k)
    titles = _titles(spark, root).select(F.col("film_id").alias("similar_film_id"), F.col("title").alias("similar_title"))
    return best.join(titles, "similar_film_id", "left").select(
        "film_id", "rank", "similar_film_id", "similar_title", "cosine", "factor")


def film_factor_segments(spark: SparkSession, root: str, k: int = 5, central: int = 20) -> DataFrame:
    """K-means (k=5) of film factors from ALS (rank 50, 10 iterations, λ 0.1), with central films."""
    clean = latest_ratings(spark, root)
    factors = fit_als(clean, rank=50, max_iter=10, reg=0.1).item_factors().cache()
    model = fit_kmeans(factors, "features", k=k, max_iter=20, seed=1)
    assigned = cluster_with_centers(factors, "features", centers_of(model))
    flagged = cluster_exemplars(assigned, "film_id", central)
    base = shared_path(spark, "film_factor_segments", fresh=True)
    factors.write.mode("overwrite").parquet(f"{base}/film_factors")
    flagged.select("film_id", "cluster", "distance").write.mode("overwrite").parquet(f"{base}/assignments")
    flagged.agg(F.sum("distance").alias("cost")).write.mode("overwrite").parquet(f"{base}/cost")
    return (flagged.join(_titles(spark, root), "film_id", "left")
            .select("film_id", "title", "cluster", "distance", "central"))


def implicit_feedback_recommendations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top films per user from implicit ALS on rating counts, with non-negative factors."""
    events = rating_events(spark, root).where(F.col("rating").isNotNull())
    counts = events.groupBy("user_id", "film_id").agg(F.count(F.lit(1)).alias("confidence"))
    fact = fit_als(counts, rating="confidence", rank=10, max_iter=10, reg=0.01, implicit=True, alpha=1.0,
                   nonnegative=True)
    return fact.recommend_all(k)


def film_graph_clusters(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Power-iteration clusters of films on the graph of cosines between all rating profiles."""
    profiles = rating_profiles(clean_rating_table(spark, root))
    clusters = cosine_graph_clusters(profiles, "film_id", "profile", k)
    return profiles.select("film_id").join(clusters.select("film_id", "cluster"), "film_id", "left")


def film_factor_mixture_clusters(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Gaussian-mixture and bisecting k-means segments of film factors (ALS rank 10, λ 0.1)."""
    clean = latest_ratings(spark, root)
    factors = fit_als(clean, rank=10, max_iter=10, reg=0.1).item_factors().cache()
    gmm = fit_gaussian_mixture(factors, "features", k=k, seed=1)
    bisect = fit_bisecting_kmeans(factors, "features", k=k, seed=1)
    mixed = mixture_assignments(gmm, factors, "features")
    split = cluster_with_centers(factors, "features", centers_of(bisect)).select(
        "film_id", F.col("cluster").alias("bisecting_cluster"))
    base = shared_path(spark, "film_factor_mixture_clusters", fresh=True)
    weights = [(i, float(w)) for i, w in enumerate(gmm.weights)]
    spark.createDataFrame(weights, "component int, weight double").write.mode("overwrite").parquet(f"{base}/weights")
    gmm.gaussiansDF.write.mode("overwrite").parquet(f"{base}/gaussians")
    return (mixed.select("film_id", "component", "probability").join(split, "film_id")
            .select("film_id", F.col("component").alias("mixture_component"),
                    F.col("probability").alias("mixture_probability"), "bisecting_cluster"))


def rating_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Distinct unusable rating events with the reason they were kept out of the clean table."""
    return clean_ratings(raw_ratings(spark, root), films(spark, root))[1]


RATING_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT user_id, film_id, rating, rated_at,
         CASE WHEN rating IS NULL THEN 'rating is null'
              WHEN rating < 1 OR rating > 5 THEN 'rating outside 1-5'
              WHEN film_id NOT IN (SELECT film_id FROM films) THEN 'film not in catalog' END AS reason
  FROM (SELECT DISTINCT * FROM ratings)
) WHERE reason IS NOT NULL
"""

POPULARITY_MAP_SUMMARY_SQL = "SELECT avg(ap_at_10) AS map_at_10 FROM (" + POPULARITY_MAP_AT_10_SQL + ")"


def film_recommendation_report(spark: SparkSession, root: str) -> DataFrame:
    """Held-out RMSE of explicit ALS and of the film-mean baseline, and MAP at 10, on a hashed fifth."""
    clean = written_once(latest_ratings(spark, root), "film_recommendation_report", "ratings")
    return recommendation_report(clean, 10)[0]


def viewer_activity_by_occupation(spark: SparkSession, root: str) -> DataFrame:
    """Rating events, active users and distinct films per occupation of registered users.

    Events are aggregated per user first (one row per user), so the join with
    the viewer table carries per-user totals, not every event; distinct films
    per occupation come from a second, (occupation, film)-keyed aggregate.
    """
    events = rating_events(spark, root).where(F.col("rating").isNotNull())
    who = viewers(spark, root).select("user_id", _occupation().alias("occupation"))
    per_user = events.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    totals = (per_user.join(who, "user_id")
              .groupBy("occupation").agg(F.sum("n").alias("ratings"), F.count(F.lit(1)).alias("users")))
    films_per = (events.select("user_id", "film_id").distinct().join(who, "user_id")
                 .select("occupation", "film_id").distinct()
                 .groupBy("occupation").agg(F.count(F.lit(1)).alias("films")))
    films_per = films_per.withColumnRenamed("occupation", "__occ")
    same = totals["occupation"].eqNullSafe(films_per["__occ"])
    return (totals.join(films_per, same, "left")
            .select("occupation", F.col("ratings").cast("bigint"), F.col("users").cast("bigint"),
                    F.coalesce("films", F.lit(0)).cast("bigint").alias("films")))


VIEWER_ACTIVITY_BY_OCCUPATION_SQL = """
WITH e AS (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL),
j AS (SELECT e.user_id, e.film_id, lower(trim(v.occupation)) AS occupation FROM e JOIN viewers v USING (user_id))
SELECT occupation, count(*)::BIGINT AS ratings, count(DISTINCT user_id)::BIGINT AS users,
       count(DISTINCT film_id)::BIGINT AS films
FROM j GROUP BY occupation
"""


def film_rating_trend(spark: SparkSession, root: str) -> DataFrame:
    """Rating events and their mean per catalog film and UTC month; months without events have no row."""
    usable = (rating_events(spark, root).where(F.col("rating").between(1, 5))
              .join(films(spark, root).select("film_id"), "film_id", "left_semi"))
    month = F.trunc(F.timestamp_seconds("rated_at").cast("date"), "month")
    return (usable.groupBy("film_id", month.alias("month"))
            .agg(F.count(F.lit(1)).alias("events"), F.avg("rating").alias("mean_rating")))


FILM_RATING_TREND_SQL = """
SELECT film_id, date_trunc('month', make_timestamp(rated_at * 1000000))::DATE AS month,
       count(*)::BIGINT AS events, avg(rating) AS mean_rating
FROM (SELECT DISTINCT * FROM ratings)
WHERE rating BETWEEN 1 AND 5 AND film_id IN (SELECT film_id FROM films)
GROUP BY ALL
"""
