"""Every job by name, as a function of (spark, tables folder) returning a DataFrame.

``python -m tunelake NAME TABLES_DIR`` runs one of them and prints a preview.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tunelake.plans import analyses, changes, cube, curation, enrichment, files, genre, history, ingest, learning, listening
from tunelake.plans import loads, lookups, names, patterns, restore, similar, sketches, turns
from tunelake.streaming import artists as stream_artists
from tunelake.streaming import logs as stream_logs
from tunelake.streaming import plays as stream_plays
from tunelake.streaming import sessions as stream_sessions

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "plays_by_month": analyses.run_plays_by_month,
    "genre_share_by_month": analyses.run_genre_share_by_month,
    "genre_plays_by_month": analyses.run_genre_plays_by_month,
    "genre_artists_by_month": analyses.run_genre_artists_by_month,
    "genre_artists_pct_by_month": analyses.run_genre_artists_pct_by_month,
    "genre_hours_by_month": analyses.run_genre_hours_by_month,
    "genre_duration_pct_by_month": analyses.run_genre_duration_pct_by_month,
    "genre_hours_by_month_from_tags": analyses.run_genre_hours_by_month_from_tags,
    "monthly_listening_report": analyses.run_monthly_listening_report,
    "tag_plays_by_month": analyses.run_tag_plays_by_month,
    "artist_plays_by_month": analyses.run_artist_plays_by_month,
    "artist_hours_by_month": analyses.run_artist_hours_by_month,
    "artist_tracks_by_plays": analyses.run_artist_tracks_by_plays,
    "artist_tracks_by_hours": analyses.run_artist_tracks_by_hours,
    "artists_played_after": analyses.run_artists_played_after,
    "artists_played_before": analyses.run_artists_played_before,
    "artist_transitions": analyses.run_artist_transitions,
    "available_years": analyses.run_available_years,
    "top_artists_by_plays": analyses.run_top_artists_by_plays,
    "top_artists_by_hours": analyses.run_top_artists_by_hours,
    "top_artists_every_year": analyses.run_top_artists_every_year,
    "top_track_by_month": analyses.run_top_track_by_month,
    "artist_listening_summary": analyses.run_artist_listening_summary,
    "latest_play_per_artist": analyses.run_latest_play_per_artist,
    "latest_plays": analyses.run_latest_plays,
    "plays_with_artist": analyses.run_plays_with_artist,
    "plays_with_duration": analyses.run_plays_with_duration,
    "flag_stale_plays": analyses.run_flag_stale_plays,
    "search_plays": analyses.run_search_plays,
    "track_play_totals": analyses.run_track_play_totals,
    "approx_distinct_artists_by_month": analyses.run_approx_distinct_artists_by_month,
    "approx_top_artists": analyses.run_approx_top_artists,
    "genre_seed_tags": genre.run_genre_seed_tags,
    "genre_related_tags": genre.run_genre_related_tags,
    "genre_candidate_tags": genre.run_genre_candidate_tags,
    "build_genre_vocabulary": genre.run_build_genre_vocabulary,
    "flag_genre_artists": genre.run_flag_genre_artists,
    "genre_tag_closure": genre.run_genre_tag_closure,
    "tag_cooccurrence": genre.run_tag_cooccurrence,
    "similar_artist_components": similar.run_similar_artist_components,
    "conform_history": history.run_conform_history,
    "conform_artist": history.run_conform_artist,
    "dedupe_track_history": history.run_dedupe_track_history,
    "rewind_history": history.run_rewind_history,
    "high_watermark": history.run_high_watermark,
    "unresearched_artists": history.run_unresearched_artists,
    "unresearched_tracks": history.run_unresearched_tracks,
    "backfill_artist_ids": history.run_backfill_artist_ids,
    "history_quality_report": history.run_history_quality_report,
    "enriched_plays": enrichment.run_enriched_plays,
    "artist_facts_at_play": enrichment.run_artist_facts_at_play,
    "artist_tag_lists": enrichment.run_artist_tag_lists,
    "export_enriched_log": enrichment.run_export_enriched_log,
    "export_play_log": enrichment.run_export_play_log,
    "export_artist_lookup": files.run_export_artist_lookup,
    "export_track_lookup": files.run_export_track_lookup,
    "read_play_log": files.run_read_play_log,
    "flatten_play_pages": ingest.run_flatten_play_pages,
    "flatten_artist_responses": ingest.run_flatten_artist_responses,
    "flatten_artist_tag_responses": ingest.run_flatten_artist_tag_responses,
    "flatten_similar_artist_responses": ingest.run_flatten_similar_artist_responses,
    "flatten_track_responses": ingest.run_flatten_track_responses,
    "flatten_similar_tag_responses": ingest.run_flatten_similar_tag_responses,
    "flatten_top_track_responses": ingest.run_flatten_top_track_responses,
    "validate_landing": ingest.run_validate_landing,
    "incremental_play_load": loads.run_incremental_play_load,
    "initial_play_load": loads.run_initial_play_load,
    "refresh_artist_metadata": loads.run_refresh_artist_metadata,
    "refresh_track_metadata": loads.run_refresh_track_metadata,
    "update_listening_store": loads.run_update_listening_store,
    "plays_with_month_totals": analyses.run_plays_with_month_totals,
    "values_heard_by_month": analyses.run_values_heard_by_month,
    "query_tables_by_sql": analyses.run_query_tables_by_sql,
    "genre_vocabulary_manual_rows": genre.run_genre_vocabulary_manual_rows,
    "load_similar_tags": lookups.run_load_similar_tags,
    "load_artist_top_tracks": lookups.run_load_artist_top_tracks,
    "listening_sessions": listening.run_listening_sessions,
    "recommend_unheard_artists": listening.run_recommend_unheard_artists,
    "learn_genre_flag": learning.run_learn_genre_flag,
    "history_changes": changes.run_history_changes,
    "restore_history_from_log": restore.run_restore_history_from_log,
    "apply_genre_curation": curation.run_apply_genre_curation,
    "similar_artist_rank": similar.run_similar_artist_rank,
    "artist_name_variants": names.run_artist_name_variants,
    "listening_cube": cube.run_listening_cube,
    "listening_sketches": sketches.run_listening_sketches,
    "session_patterns": patterns.run_session_patterns,
    "listening_turns": turns.run_listening_turns,
    "stream_play_pages": stream_plays.run_stream_play_pages,
    "stream_plays_by_month": stream_plays.run_stream_plays_by_month,
    "stream_listening_sessions": stream_sessions.run_stream_listening_sessions,
    "stream_play_log": stream_logs.run_stream_play_log,
    "stream_artist_metadata": stream_artists.run_stream_artist_metadata,
}
