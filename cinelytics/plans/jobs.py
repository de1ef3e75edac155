"""Runnable jobs: each takes a session and the folder of input tables.

A job reads the Parquet input tables it needs from ``tables_dir`` and returns
its result as a lazy DataFrame. Jobs that store tables write them under a fresh
folder of the session's shared work root (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import (catalog, favourites, features, genres, graph, matching, models, recommend, reports, shifts,
                         similarity, sketches, stats, timeline, uploads, users)
from ..session import work_root
from ..sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# --- the five saved reports -------------------------------------------------

def movies_avg_rating_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.movies_avg_rating(_t(spark, tables_dir, "movies"), _t(spark, tables_dir, "ratings"))


def most_active_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.most_active_users(_t(spark, tables_dir, "ratings"))


def genre_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.genre_count(_t(spark, tables_dir, "movies"))


def most_common_rating_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.most_common_rating(_t(spark, tables_dir, "ratings"))


def movies_under_25_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.movies_under_25(_t(spark, tables_dir, "movies"), _t(spark, tables_dir, "ratings"),
                                   _t(spark, tables_dir, "users"))


def _ratings(spark, d):
    return _t(spark, d, "ratings")


def _movies(spark, d):
    return _t(spark, d, "movies")


def _users(spark, d):
    return _t(spark, d, "users")


# --- per-movie and per-user statistics -------------------------------------

def most_common_rating_per_movie_job(spark, tables_dir):
    return stats.most_common_rating_per_movie(_ratings(spark, tables_dir))


def movie_rating_stats_job(spark, tables_dir):
    return stats.movie_rating_stats(_ratings(spark, tables_dir))


def user_rating_stats_job(spark, tables_dir):
    return stats.user_rating_stats(_ratings(spark, tables_dir))


def rating_histogram_job(spark, tables_dir):
    return stats.rating_histogram(_ratings(spark, tables_dir))


def controversial_movies_job(spark, tables_dir):
    return stats.controversial_movies(_movies(spark, tables_dir), _ratings(spark, tables_dir))


def bayesian_movie_score_job(spark, tables_dir):
    work_root(spark)
    return stats.bayesian_movie_score(_movies(spark, tables_dir), _ratings(spark, tables_dir))


def rater_age_profile_job(spark, tables_dir):
    return stats.rater_age_profile(_users(spark, tables_dir), _ratings(spark, tables_dir))


def movie_tag_summary_job(spark, tables_dir):
    return stats.movie_tag_summary(_movies(spark, tables_dir), _t(spark, tables_dir, "tags"),
                                   _ratings(spark, tables_dir))


def rating_zscores_job(spark, tables_dir):
    return stats.rating_zscores(_ratings(spark, tables_dir))


# --- data quality of the stored tables -------------------------------------

def ratings_quality_summary_job(spark, tables_dir):
    return stats.ratings_quality_summary(_ratings(spark, tables_dir), _movies(spark, tables_dir),
                                         _users(spark, tables_dir))


def orphan_ratings_job(spark, tables_dir):
    return stats.orphan_ratings(_ratings(spark, tables_dir), _movies(spark, tables_dir))


def unrated_movies_job(spark, tables_dir):
    return stats.unrated_movies(_movies(spark, tables_dir), _ratings(spark, tables_dir))


def raters_without_profile_job(spark, tables_dir):
    return stats.raters_without_profile(_ratings(spark, tables_dir), _users(spark, tables_dir))


def shared_titles_job(spark, tables_dir):
    return stats.shared_titles(_movies(spark, tables_dir))


def out_of_range_ratings_job(spark, tables_dir):
    return stats.out_of_range_ratings(_ratings(spark, tables_dir))


def exact_duplicate_ratings_job(spark, tables_dir):
    return stats.exact_duplicate_ratings(_ratings(spark, tables_dir))


def rerated_pairs_job(spark, tables_dir):
    return stats.rerated_pairs(_ratings(spark, tables_dir))


def links_id_problems_job(spark, tables_dir):
    return catalog.links_id_problems(_t(spark, tables_dir, "links"))


def movie_external_ids_job(spark, tables_dir):
    return catalog.movie_external_ids(_movies(spark, tables_dir), _t(spark, tables_dir, "links"))


# --- calendar and sequences --------------------------------------------------

def ratings_per_year_job(spark, tables_dir):
    return timeline.ratings_per_year(_ratings(spark, tables_dir))


def monthly_active_raters_job(spark, tables_dir):
    return timeline.monthly_active_raters(_ratings(spark, tables_dir))


def most_active_users_per_year_job(spark, tables_dir):
    return timeline.most_active_users_per_year(_ratings(spark, tables_dir))


def cohort_retention_job(spark, tables_dir):
    return timeline.cohort_retention(_ratings(spark, tables_dir))


def user_rating_history_job(spark, tables_dir):
    return timeline.user_rating_history(_ratings(spark, tables_dir))


def movie_running_average_job(spark, tables_dir):
    return timeline.movie_running_average(_ratings(spark, tables_dir))


def rating_sessions_job(spark, tables_dir):
    return timeline.rating_sessions(_ratings(spark, tables_dir))


# --- genres -----------------------------------------------------------------

def genre_count_normalized_job(spark, tables_dir):
    return genres.genre_count_normalized(_movies(spark, tables_dir))


def genre_avg_rating_job(spark, tables_dir):
    return genres.genre_avg_rating(_movies(spark, tables_dir), _ratings(spark, tables_dir))


def median_rating_per_genre_job(spark, tables_dir):
    return genres.median_rating_per_genre(_movies(spark, tables_dir), _ratings(spark, tables_dir))


def top_movies_per_genre_job(spark, tables_dir):
    return genres.top_movies_per_genre(_movies(spark, tables_dir), _ratings(spark, tables_dir))


def genre_cooccurrence_job(spark, tables_dir):
    return genres.genre_cooccurrence(_movies(spark, tables_dir))


def age_band_genre_ratings_job(spark, tables_dir):
    return genres.age_band_genre_ratings(_ratings(spark, tables_dir), _users(spark, tables_dir),
                                         _movies(spark, tables_dir))


def gender_movie_avg_job(spark, tables_dir):
    return genres.gender_movie_avg(_ratings(spark, tables_dir), _users(spark, tables_dir),
                                   _movies(spark, tables_dir))


def user_genre_profile_job(spark, tables_dir):
    return genres.user_genre_profile(_ratings(spark, tables_dir), _movies(spark, tables_dir))


# --- tags and titles ---------------------------------------------------------

def tag_counts_normalized_job(spark, tables_dir):
    return catalog.tag_counts_normalized(_t(spark, tables_dir, "tags"))


def top_tags_per_movie_job(spark, tables_dir):
    return catalog.top_tags_per_movie(_t(spark, tables_dir, "tags"))


def release_year_counts_job(spark, tables_dir):
    return catalog.release_year_counts(_movies(spark, tables_dir))


def title_word_index_job(spark, tables_dir):
    return catalog.title_word_index(_movies(spark, tables_dir))


def near_duplicate_titles_job(spark, tables_dir):
    return catalog.near_duplicate_titles(_movies(spark, tables_dir))


# --- incoming uploads --------------------------------------------------------

def rating_upload_rejects_job(spark, tables_dir):
    return uploads.rating_upload_rejects(_t(spark, tables_dir, "rating_uploads"))


def rating_field_cast_errors_job(spark, tables_dir):
    return uploads.rating_field_cast_errors(_t(spark, tables_dir, "rating_uploads"))


def required_field_nulls_job(spark, tables_dir):
    return uploads.required_field_nulls(_t(spark, tables_dir, "rating_uploads"),
                                        _t(spark, tables_dir, "movie_uploads"))


def resent_uploads_job(spark, tables_dir):
    return uploads.resent_uploads(_t(spark, tables_dir, "rating_uploads"))


def duplicate_movie_keys_job(spark, tables_dir):
    return uploads.duplicate_movie_keys(_movies(spark, tables_dir), _t(spark, tables_dir, "movie_uploads"))


def movie_upload_rejects_job(spark, tables_dir):
    work_root(spark)
    rows = uploads.movie_upload_rows(_t(spark, tables_dir, "movie_uploads"), _movies(spark, tables_dir))
    return uploads.movie_upload_rejects(rows, uploads.movie_upload_status(rows))


# --- approximate statistics and sampling ---------------------------------------

def approx_distinct_raters_per_movie_job(spark, tables_dir):
    return sketches.approx_distinct_raters_per_movie(_ratings(spark, tables_dir))


def approx_rating_quantiles_job(spark, tables_dir):
    return sketches.approx_rating_quantiles(_ratings(spark, tables_dir))


def approx_heavy_hitter_movies_job(spark, tables_dir):
    return sketches.heavy_hitter_movies(_ratings(spark, tables_dir))


def stratified_rating_sample_job(spark, tables_dir):
    return sketches.stratified_rating_sample(_ratings(spark, tables_dir))


# --- rating graph ---------------------------------------------------------------

def rating_graph_pagerank_job(spark, tables_dir):
    return graph.pagerank(_ratings(spark, tables_dir))


def rating_graph_components_job(spark, tables_dir):
    return graph.connected_components(_ratings(spark, tables_dir))


# --- models ---------------------------------------------------------------------

def baseline_rating_predictor_job(spark, tables_dir):
    return models.baseline_predictor(_ratings(spark, tables_dir))


def als_rating_model_job(spark, tables_dir):
    return models.als_holdout_predictions(_ratings(spark, tables_dir))


def user_top_n_recommendations_job(spark, tables_dir):
    return recommend.recommend_by_rating(_ratings(spark, tables_dir), _movies(spark, tables_dir))


def user_taste_clusters_job(spark, tables_dir):
    work_root(spark)
    return models.taste_clusters(_ratings(spark, tables_dir), _movies(spark, tables_dir))


def movie_copair_counts_job(spark, tables_dir):
    return timeline.movie_copair_counts(_ratings(spark, tables_dir))


def similar_movies_job(spark, tables_dir):
    return similarity.similar_movies(_ratings(spark, tables_dir))


def similar_movie_pairs_job(spark, tables_dir):
    return similarity.similar_pairs(_ratings(spark, tables_dir), 0.5)


def movie_pairs_job(spark, tables_dir):
    return timeline.movie_pairs(_ratings(spark, tables_dir))


def rating_features_as_of_job(spark, tables_dir):
    return features.rating_features_as_of(_ratings(spark, tables_dir), _movies(spark, tables_dir))


def movie_rating_shifts_job(spark, tables_dir):
    return shifts.movie_rating_shifts(_ratings(spark, tables_dir))


def favourite_movie_sets_job(spark, tables_dir):
    work_root(spark)
    return favourites.favourite_sets(_ratings(spark, tables_dir), _movies(spark, tables_dir))


def match_uploaded_titles_job(spark, tables_dir):
    return matching.match_titles(read_table(spark, tables_dir, "movie_uploads"), _movies(spark, tables_dir))
