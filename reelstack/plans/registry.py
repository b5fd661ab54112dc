"""Every job entry point by name; each takes (spark, tables_dir)."""

from __future__ import annotations

from reelstack.plans import (
    catalog_jobs,
    ratings_jobs,
    stream_jobs,
)

JOBS = {
    "ratings_clean_table": ratings_jobs.ratings_clean_table,
    "ratings_quality_report": ratings_jobs.ratings_quality_report,
    "rating_labels": ratings_jobs.rating_labels,
    "movie_popularity": ratings_jobs.movie_popularity,
    "user_rating_totals": ratings_jobs.user_rating_totals,
    "most_rated_movies": ratings_jobs.most_rated_movies,
    "movie_catalog_load": catalog_jobs.movie_catalog_load,
    "movie_rating_stats": catalog_jobs.movie_rating_stats,
    "movie_rating_moments": catalog_jobs.movie_rating_moments,
    "movie_profiles": catalog_jobs.movie_profiles,
    "movie_genre_pairs": catalog_jobs.movie_genre_pairs,
    "genre_vocabulary": catalog_jobs.genre_vocabulary,
    "genre_string_index": catalog_jobs.genre_string_index,
    "movie_genre_multihot": catalog_jobs.movie_genre_multihot,
    "movie_genre_multihot_alpha": catalog_jobs.movie_genre_multihot_alpha,
    "movie_id_onehot": catalog_jobs.movie_id_onehot,
    "movie_genre_counts": catalog_jobs.movie_genre_counts,
    "rating_count_buckets": catalog_jobs.rating_count_buckets,
    "scaled_avg_rating": catalog_jobs.scaled_avg_rating,
    "movie_rating_encoders": catalog_jobs.movie_rating_encoders,
    "stream_batch_word_counts": stream_jobs.stream_batch_word_counts,
    "stream_total_word_counts": stream_jobs.stream_total_word_counts,
    "ratings_file_ingest": ratings_jobs.ratings_file_ingest,
}
