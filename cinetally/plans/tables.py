"""Table-driven runs of every job and report.

Each function takes a session and a folder holding the line tables and the rating log
as Parquet (``rating_lines``, ``movie_lines``, ``favourite_lines``,
``named_favourite_lines``, ``like_count_lines``, ``rating_log``) and returns the
job's result as a DataFrame. Jobs that write text hand-offs or quarantine tables write
them to a fresh folder under the session's shared checkpoint folder and return what
they wrote or computed.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.functions.text import title_of
from cinetally.operators import (
    catalogue,
    favourites,
    flow,
    histories,
    likes,
    popularity,
    quality,
    recommend,
    reports,
    sketches,
    summaries,
    titles,
)
from cinetally.plans import jobs, quarantine, ratings
from cinetally.session import materialize, scratch_path
from cinetally.sources import ingest
from cinetally.sources.lines import (
    numbered_output,
    read_line_table,
    scan_lines,
    under_folder,
)
from cinetally.sources.sinks import write_catalogue

LEGACY_EXPORTS = "exports/legacy"
TOP_K = 10
HEAVY_SHARE = 0.001
#: Newer ratings test the predictions.
HELD_OUT_SINCE = datetime(2026, 1, 1, tzinfo=timezone.utc)


# ---------------------------------------------------------------------------------------
# Inputs


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_line_table(spark, f"{data_dir.rstrip('/')}/{name}.parquet")


def rating_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The app rating log: ``event_id, user_id, movie_id, rating`` and its other columns."""
    return _table(spark, data_dir, "rating_log")


def catalogue_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """ok rows of the catalogue: ``movie_id, movie_name``, repeats kept."""
    movies = ingest.ingest_movies(_lines(spark, data_dir, "movie_lines"))
    return ingest.accepted(movies).select("movie_id", "movie_name")


def _ok_favourite_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.accepted(ingest.ingest_favourites(_lines(spark, data_dir, "favourite_lines")))


def _titled_named_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    named = ingest.ingest_named_favourites(_lines(spark, data_dir, "named_favourite_lines"))
    return popularity.extract_title(ingest.accepted(named))


# ---------------------------------------------------------------------------------------
# Ingest and quarantine


def ingest_ratings_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating export line with its lenient status and parsed fields."""
    return ingest.ingest_ratings_lenient(_lines(spark, data_dir, "rating_lines")).drop("line")


def ingest_ratings_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy rating export lines parsed strictly; any unparsable rating fails the run."""
    legacy = under_folder(_lines(spark, data_dir, "rating_lines"), LEGACY_EXPORTS)
    strict = ingest.ingest_ratings_strict(legacy).drop("line")
    strict.agg(F.count("rating")).collect()  # reads every rating, so a bad one fails the run here
    return strict


def ingest_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue line with its status and ``movie_id, movie_name``."""
    return ingest.ingest_movies(_lines(spark, data_dir, "movie_lines")).drop("line")


def ingest_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ``user<TAB>movie`` hand-off line with its status and fields."""
    return ingest.ingest_favourites(_lines(spark, data_dir, "favourite_lines")).drop("line")


def ingest_named_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ``user<TAB>name`` hand-off line with its status and fields."""
    lines = _lines(spark, data_dir, "named_favourite_lines")
    return ingest.ingest_named_favourites(lines).drop("line")


def ingest_like_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ``title<TAB>count`` hand-off line with its status and fields."""
    return ingest.ingest_like_counts(_lines(spark, data_dir, "like_count_lines")).drop("line")


def ratings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating lines the lenient ingest rejects, with the reason; stored beside accepted rows."""
    ingested = ingest.ingest_ratings_lenient(_lines(spark, data_dir, "rating_lines"))
    tables = quarantine.write_accepted_and_rejected(
        ingested, scratch_path(spark, "ratings"), ["user_id", "movie_id", "rating"]
    )
    return tables.rejected.select("file_name", "line_no", "reason", "line")


def ratings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rating exports as one typed table, written by month."""
    return ratings.store_ratings(_lines(spark, data_dir, "rating_lines"), scratch_path(spark, "ratings-table"))


def catalogue_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue lines that cannot be read, with the reason; written beside the accepted rows."""
    ingested = ingest.ingest_movies(_lines(spark, data_dir, "movie_lines"))
    tables = quarantine.write_accepted_and_rejected(
        ingested, scratch_path(spark, "catalogue"), ["movie_id", "movie_name"]
    )
    return tables.rejected.select("file_name", "line_no", "line", "reason")


def handoff_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines of all three hand-off formats, tagged by source, written as one table."""
    sources = {
        "favourite_lines": ingest.ingest_favourites,
        "named_favourite_lines": ingest.ingest_named_favourites,
        "like_count_lines": ingest.ingest_like_counts,
    }
    rejects = [
        quarantine.rejected_lines(parse(_lines(spark, data_dir, name))).withColumn(
            "source", F.lit(name)
        )
        for name, parse in sources.items()
    ]
    combined = rejects[0].unionByName(rejects[1]).unionByName(rejects[2])
    table = quarantine.write_table(
        combined.select("source", "file_name", "line_no", "line", "reason"),
        scratch_path(spark, "handoff-quarantine"),
    )
    return table


def like_count_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named favourite lines the like count job does not count, with the reason."""
    named = ingest.ingest_named_favourites(_lines(spark, data_dir, "named_favourite_lines"))
    return quarantine.uncounted_named_lines(named)


def strict_blocking_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating lines that would make the strict ingest fail: kept lines with a bad rating."""
    parsed = ingest.strict_rating_fields(_lines(spark, data_dir, "rating_lines"))
    return parsed.where(F.col("keep") & ~F.col("rating_ok")).select(
        "file_name", "line_no", "line", "rating_text"
    )


def ingest_status_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rating export file: how many lines ended in each ingest status."""
    ingested = ingest.ingest_ratings_lenient(_lines(spark, data_dir, "rating_lines"))

    def count(status: str):
        return F.count_if(F.col("status") == status).alias(status)

    return ingested.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        count(ingest.HEADER),
        count(ingest.SHORT),
        count(ingest.BAD_RATING),
        count(ingest.OK),
    )


def header_lines_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rating export file: its first line and whether each ingest rule treats it as a header."""
    first = _lines(spark, data_dir, "rating_lines").where(F.col("line_no") == 0)
    lenient = ingest.ingest_ratings_lenient(first)
    strict = ingest.strict_rating_fields(
        lenient.select("file_name", "line", F.lit(False).alias("is_first_line"), "status")
    )
    return strict.select(
        "file_name",
        F.col("line").alias("first_line"),
        F.lit(True).alias("strict_drops"),
        (F.col("status") == ingest.HEADER).alias("lenient_header"),
        (F.col("keep") & F.col("rating_ok")).alias("lost_rating"),
    )


# ---------------------------------------------------------------------------------------
# Favourites from the rating log


def eligible_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating log rows that may win a favourite: known movie and a positive, non-NaN rating."""
    return favourites.eligible_ratings(rating_log(spark, data_dir)).select(
        "event_id", "user_id", "movie_id", "rating"
    )


def favourite_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's highest-rated movie over the rating log, ties to the smallest movie id."""
    return favourites.favourite_per_user(rating_log(spark, data_dir))


def users_without_favourite_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating log users with rows but none eligible, with their row count."""
    return favourites.users_without_favourite(rating_log(spark, data_dir))


def favourite_with_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's favourite movie with the winning rating and how many movies tied."""
    return favourites.favourite_with_rating(rating_log(spark, data_dir))


def tied_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose top rating is shared by several movies, with every tied movie."""
    return favourites.tied_top_movies(rating_log(spark, data_dir))


def favourite_count_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users have each movie as their favourite."""
    return favourites.favourite_count_per_item(favourite_per_user(spark, data_dir))


def favourite_names_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's favourite joined to every catalogue name of that movie id."""
    return catalogue.join_movie_names(
        favourite_per_user(spark, data_dir), catalogue_rows(spark, data_dir)
    ).select("user_id", "movie_id", "movie_name")


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's current rating of each movie in the rating log."""
    return reports.latest_ratings(rating_log(spark, data_dir))


def movie_rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raters, mean rating and favourites of every catalogue movie."""
    return reports.movie_rating_report(
        dedupe_movies(spark, data_dir),
        latest_ratings(spark, data_dir),
        favourite_per_user(spark, data_dir),
    )


def favourite_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with a favourite of each genre, and the genre's most favoured movie."""
    return reports.favourite_genres(favourite_names_from_log(spark, data_dir))


def stale_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose stored favourite lines no longer match the rating exports."""
    ok = ingest.accepted(ingest.ingest_ratings_lenient(_lines(spark, data_dir, "rating_lines")))
    fresh = favourites.favourite_per_user(ok).where("movie_id != ''")  # no hand-off line holds an empty id
    return reports.stale_favourites(fresh, _ok_favourite_lines(spark, data_dir))


def recommend_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten movies for each user, liked by users with the same top-rated movies."""
    return recommend.recommend_movies(rating_log(spark, data_dir), dedupe_movies(spark, data_dir), TOP_K)


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings given since 2026, with predictions learned from those before."""
    return recommend.predict_ratings(latest_ratings(spark, data_dir), HELD_OUT_SINCE)


def monthly_title_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten titles of each month that most users had as that month's favourite."""
    dated = rating_log(spark, data_dir).where("rated_at is not null")
    # A user counts anew in every month.
    monthly = dated.withColumn("user_id", F.struct(reports.utc_month(F.col("rated_at")).alias("month"), "user_id"))
    named = catalogue.join_movie_names(favourites.favourite_per_user(monthly), catalogue_rows(spark, data_dir))
    likes = (
        named.select("user_id.month", title_of("movie_name").alias("title"))
        .where("title is not null")
        .groupBy("month", "title")
        .agg(F.count("*").alias("like_count"))
    )
    return reports.monthly_chart(materialize(likes), TOP_K)


def rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's sittings in the log, with their length and number of ratings."""
    return histories.rating_sessions(rating_log(spark, data_dir))


def rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rating with what was known about its user and movie at the time."""
    return histories.rating_features(rating_log(spark, data_dir))


def likes_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likes by genre, month and source with all subtotals."""
    return likes.likes_cube(likes.likes_with_origin(rating_log(spark, data_dir), dedupe_movies(spark, data_dir)))


def favourite_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies ranked by how strongly users' favourites move towards them."""
    return flow.favourite_flow_rank(rating_log(spark, data_dir))


def liked_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of movies that one in a hundred users have together among their top-rated ones."""
    return likes.liked_together(rating_log(spark, data_dir))


def rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of each movie's ratings by month and year, from stored monthly summaries."""
    path = scratch_path(spark, "monthly-ratings")
    summaries.monthly_rating_summaries(rating_log(spark, data_dir)).write.parquet(path)
    return summaries.rating_quantiles(spark.read.parquet(path))


def genre_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated users that every two genres share."""
    return summaries.genre_audience_overlap(rating_log(spark, data_dir), dedupe_movies(spark, data_dir))


def _titled_log_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    named = favourite_names_from_log(spark, data_dir)
    return named.withColumn("title", title_of("movie_name")).where(F.col("title").isNotNull())


def like_counts_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per title from log favourites and the catalogue, without text hand-offs."""
    return popularity.like_count_per_title(_titled_log_favourites(spark, data_dir))


def like_groups_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles grouped by like count, from the rating log and catalogue directly."""
    return popularity.titles_by_like_count(like_counts_from_log(spark, data_dir), with_size=True)


def merged_title_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log like counts of titles shared by several favourite movie ids, with those ids."""
    return popularity.merged_title_likes(_titled_log_favourites(spark, data_dir))


def top_liked_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most-liked titles from the rating log and catalogue, ranked."""
    return popularity.top_titles(like_counts_from_log(spark, data_dir), TOP_K)


def approx_favourite_user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of users with a favourite (HyperLogLog++)."""
    eligible = favourites.eligible_ratings(rating_log(spark, data_dir))
    return sketches.approx_distinct(eligible, "user_id", "users")


def favourite_changes_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log event, in arrival order, after which a user's favourite movie changes."""
    return favourites.favourite_changes(rating_log(spark, data_dir), ["arrived_at", "event_id"])


def like_count_changes_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title's like count after every favourite change in the log that moves it."""
    return popularity.like_count_changes(
        favourite_changes_from_log(spark, data_dir),
        catalogue.catalogue_titles(catalogue_rows(spark, data_dir)),
        ["arrived_at", "event_id"],
    )


def title_like_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title's highest like count over the log history and when it first reached it."""
    order = ["arrived_at", "event_id"]
    return popularity.like_count_peaks(like_count_changes_from_log(spark, data_dir), order)


def copied_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating log events stored more than once, with their number of copies.

    The favourite jobs count a resent event like any other row, which is harmless for a
    maximum but worth watching in the feed that writes the log.
    """
    return quality.copied_rows(rating_log(spark, data_dir))


# ---------------------------------------------------------------------------------------
# Catalogue


def dedupe_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One catalogue name per movie id, with how often the id is listed."""
    return catalogue.dedupe_movies(catalogue_rows(spark, data_dir))


def merge_catalogue_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every movie's newest and first name, after writing the merged catalogue as text files."""
    listings = ingest.accepted(ingest.ingest_movies(_lines(spark, data_dir, "movie_lines")))
    merged = materialize(catalogue.merge_listings(listings))
    write_catalogue(merged, scratch_path(spark, "merged-catalogue"))
    return merged


def similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films of the catalogue and a partner's list whose titles are spelled differently but alike."""
    partner = ingest.accepted(ingest.ingest_movies(_lines(spark, data_dir, "partner_lines")))
    lists = {"own": dedupe_movies(spark, data_dir), "partner": catalogue.dedupe_movies(partner)}
    own, other = (films.select(F.lit(name).alias("catalogue"), "movie_id", "movie_name") for name, films in lists.items())
    return titles.similar_titles(own.union(other))


def catalogue_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows with the title cut from each name."""
    return catalogue.catalogue_titles(catalogue_rows(spark, data_dir))


def catalogue_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie ids that appear on more than one catalogue line, with their names."""
    return catalogue.catalogue_duplicate_ids(catalogue_rows(spark, data_dir))


def title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles that several catalogue movie ids share, with the ids the like count merges."""
    return catalogue.title_collisions(catalogue_rows(spark, data_dir))


def unknown_favourite_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Favourite hand-off rows whose movie id is not in the catalogue."""
    known = catalogue_rows(spark, data_dir).select("movie_id")
    return catalogue.unknown_favourite_movies(
        _ok_favourite_lines(spark, data_dir).select("file_name", "line_no", "user_id", "movie_id"),
        known,
    )


def unmatched_movie_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join keys on either side of the name join that find no partner."""
    return catalogue.unmatched_movie_keys(
        _ok_favourite_lines(spark, data_dir), catalogue_rows(spark, data_dir)
    )


# ---------------------------------------------------------------------------------------
# Like counts from named favourite lines


def extract_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted named favourite lines cut down to the title the like count keys on."""
    return _titled_named_lines(spark, data_dir).select("file_name", "line_no", "user_id", "title")


def like_count_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per title from the named favourite hand-off lines."""
    lines = _lines(spark, data_dir, "named_favourite_lines")
    return jobs.run_like_counts(lines, scratch_path(spark, "like-counts")).table


def titles_by_like_count_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles grouped by like count, as a sorted array per count."""
    counts = popularity.like_count_per_title(_titled_named_lines(spark, data_dir))
    return popularity.titles_by_like_count_array(counts)


def approx_like_count_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate users per title from a count-min sketch."""
    estimates = sketches.estimate_counts(_titled_named_lines(spark, data_dir), "title")
    return estimates.select("title", F.col("estimate").alias("like_count_estimate"))


def approx_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles holding at least a set share of all likes, found with a count-min sketch."""
    hitters = sketches.heavy_hitters(_titled_named_lines(spark, data_dir), "title", HEAVY_SHARE)
    return hitters.select("title", F.col("estimate").alias("like_count_estimate"))


def approx_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct titles (HyperLogLog++)."""
    return sketches.approx_distinct(_titled_named_lines(spark, data_dir), "title", "titles")


# ---------------------------------------------------------------------------------------
# The jobs, writing their text hand-offs


def highest_rated_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict favourite job over the legacy exports, written as text hand-off lines."""
    legacy = under_folder(_lines(spark, data_dir, "rating_lines"), LEGACY_EXPORTS)
    return jobs.run_highest_rated_strict(legacy, scratch_path(spark, "strict")).table


def highest_rated_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lenient favourite job over all rating exports, with its counters."""
    lines = _lines(spark, data_dir, "rating_lines")
    return jobs.run_highest_rated_lenient(lines, scratch_path(spark, "lenient")).table


def highest_rated_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The name join job: favourite hand-off lines joined to the catalogue."""
    job = jobs.run_highest_rated_names(
        _lines(spark, data_dir, "favourite_lines"),
        _lines(spark, data_dir, "movie_lines"),
        scratch_path(spark, "names"),
    )
    return job.table.select("user_id", "movie_id", "movie_name")


def like_count_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The like count job: counts per title, then titles grouped by count."""
    job = jobs.run_like_count_groups(
        _lines(spark, data_dir, "named_favourite_lines"),
        scratch_path(spark, "like-counts"),
        scratch_path(spark, "like-groups"),
    )
    return job.table


def like_groups_from_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second half of the like count job, from ``title<TAB>count`` lines."""
    lines = _lines(spark, data_dir, "like_count_lines")
    return jobs.run_like_groups_from_counts(lines, scratch_path(spark, "like-groups")).table


def like_groups_from_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name join then like count job, from the favourite hand-off lines."""
    job = jobs.run_like_groups_from_favourites(
        _lines(spark, data_dir, "favourite_lines"),
        _lines(spark, data_dir, "movie_lines"),
        scratch_path(spark, "like-counts"),
        scratch_path(spark, "like-groups"),
    )
    return job.table


def favourites_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating exports and catalogue all the way to titles grouped by like count."""
    job = jobs.run_favourites_end_to_end(
        _lines(spark, data_dir, "rating_lines"),
        _lines(spark, data_dir, "movie_lines"),
        scratch_path(spark, "like-counts"),
        scratch_path(spark, "like-groups"),
    )
    return job.table


def favourites_end_to_end_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The end-to-end like groups as one lazy plan, without writing hand-off folders."""
    chain = jobs.favourites_chain(
        _lines(spark, data_dir, "rating_lines"), _lines(spark, data_dir, "movie_lines")
    )
    return chain.like_groups


def favourite_names_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating exports and catalogue to ``user<TAB>name`` favourite lines."""
    job = jobs.run_favourite_names_end_to_end(
        _lines(spark, data_dir, "rating_lines"),
        _lines(spark, data_dir, "movie_lines"),
        scratch_path(spark, "names"),
    )
    return job.table.select("user_id", "movie_id", "movie_name")


def handoff_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the end-to-end chain loses at its text hand-offs, with the stage."""
    chain = jobs.favourites_chain(
        _lines(spark, data_dir, "rating_lines"), _lines(spark, data_dir, "movie_lines")
    )
    return jobs.handoff_losses(chain)


def users_without_favourite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with valid rating lines but no rating that can win, with their ok line count."""
    ok = ingest.accepted(ingest.ingest_ratings_lenient(_lines(spark, data_dir, "rating_lines")))
    return favourites.users_without_favourite(ok, rows_column="ok_lines")


def quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data-quality counters of the lenient favourite job and the name join."""
    combined, _ = jobs.lenient_favourite_stage(_lines(spark, data_dir, "rating_lines"))
    per_user, per_status = jobs.split_lenient_result(materialize(combined))
    favourites_in = ingest.ingest_favourites(_lines(spark, data_dir, "favourite_lines"))
    stage = jobs.name_join_stage(ingest.accepted(favourites_in), _lines(spark, data_dir, "movie_lines"))
    return jobs.counters_of(per_user, per_status, favourites_in, stage)


# ---------------------------------------------------------------------------------------
# The exact text each job writes, numbered in reading order


def _written_lines(spark: SparkSession, folder: str) -> DataFrame:
    return numbered_output(scan_lines(spark, folder, line_end="\n"))


def favourites_tsv_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """The favourite hand-off file exactly as written: ``user<TAB>movie`` lines."""
    out = scratch_path(spark, "lenient")
    jobs.run_highest_rated_lenient(_lines(spark, data_dir, "rating_lines"), out)
    return _written_lines(spark, out)


def named_favourites_tsv_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """The named favourite hand-off file exactly as written."""
    out = scratch_path(spark, "names")
    jobs.run_highest_rated_names(
        _lines(spark, data_dir, "favourite_lines"), _lines(spark, data_dir, "movie_lines"), out
    )
    return _written_lines(spark, out)


def _like_count_outputs(spark: SparkSession, data_dir: str) -> dict[str, str]:
    job = jobs.run_like_count_groups(
        _lines(spark, data_dir, "named_favourite_lines"),
        scratch_path(spark, "like-counts"),
        scratch_path(spark, "like-groups"),
    )
    return job.outputs


def like_counts_tsv_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """The like count file exactly as written: ``title<TAB>count`` lines."""
    return _written_lines(spark, _like_count_outputs(spark, data_dir)["like_counts"])


def like_groups_tsv_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """The like group file exactly as written: ``count<TAB>titles`` lines."""
    return _written_lines(spark, _like_count_outputs(spark, data_dir)["like_groups"])
