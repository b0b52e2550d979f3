"""Reference SQL (DuckDB) for the queries whose result SQL can state exactly.

Each statement runs over views named like the stored tables and uses the
queries' default parameters.
"""

from __future__ import annotations

from rookery.operators import (
    activity,
    erasure,
    game_records,
    matchups,
    players,
    pregame,
    reports,
    suggestions,
    validate,
    year_review,
)
from rookery.sources import archives, game_files

ORACLE_SQL: dict[str, str] = {
    "stream_reject_monitor": validate.REJECT_REASON_SUMMARY_SQL,
    "stream_hourly_game_counts": validate.HOURLY_GAME_COUNTS_SQL,
    "stream_best_wins": reports.BEST_WINS_ALL_SQL,
    "stream_player_stats": players.player_stats_sql(validate.CURRENT_VERSIONS_SQL),
    "loaded_player_stats": players.player_stats_sql(validate.VALIDATE_AND_LOAD_GAMES_SQL),
    "validate_games": validate.VALIDATE_GAMES_SQL,
    "valid_games": validate.VALID_GAMES_SQL,
    "reject_reason_summary": validate.REJECT_REASON_SUMMARY_SQL,
    "constraint_violations": validate.CONSTRAINT_VIOLATIONS_SQL,
    "duplicate_game_ids_in_slice": validate.DUPLICATE_GAME_IDS_IN_SLICE_SQL,
    "validate_and_load_games": validate.VALIDATE_AND_LOAD_GAMES_SQL,
    "archive_request_urls": archives.ARCHIVE_REQUEST_URLS_SQL,
    "fetch_schedule": archives.FETCH_SCHEDULE_SQL,
    "account_names": game_records.ACCOUNT_NAMES_SQL,
    "opening_explorer": game_records.OPENING_EXPLORER_SQL,
    "duplicate_requests": archives.DUPLICATE_REQUESTS_SQL,
    "landing_duplicates": archives.LANDING_DUPLICATES_SQL,
    "deciding_responses": archives.DECIDING_RESPONSES_SQL,
    "fetch_failure_report": archives.FETCH_FAILURE_REPORT_SQL,
    "player_stats_drift": players.PLAYER_STATS_DRIFT_SQL,
    "performance_vs_expectation": matchups.PERFORMANCE_VS_EXPECTATION_SQL,
    "raw_slice_for_requests": archives.RAW_SLICE_FOR_REQUESTS_SQL,
    "player_games": players.PLAYER_GAMES_SQL,
    "player_stats_from_games": players.PLAYER_STATS_FROM_GAMES_SQL,
    "load_player_stats": players.LOAD_PLAYER_STATS_SQL,
    "stale_player_stats": players.STALE_PLAYER_STATS_SQL,
    "case_variant_players": players.CASE_VARIANT_PLAYERS_SQL,
    "player_summary": reports.PLAYER_SUMMARY_SQL,
    "player_summary_all": reports.PLAYER_SUMMARY_ALL_SQL,
    "time_class_report": reports.TIME_CLASS_REPORT_SQL,
    "time_class_report_all": reports.TIME_CLASS_REPORT_ALL_SQL,
    "time_class_report_player_view": reports.TIME_CLASS_REPORT_PLAYER_VIEW_SQL,
    "games_won_by_player": reports.GAMES_WON_BY_PLAYER_SQL,
    "best_wins": reports.BEST_WINS_SQL,
    "best_wins_all": reports.BEST_WINS_ALL_SQL,
    "monthly_player_stats": activity.MONTHLY_PLAYER_STATS_SQL,
    "daily_activity": activity.DAILY_ACTIVITY_SQL,
    "player_activity_span": activity.PLAYER_ACTIVITY_SPAN_SQL,
    "rating_history": activity.RATING_HISTORY_SQL,
    "rating_change_per_game": activity.RATING_CHANGE_PER_GAME_SQL,
    "rating_jumps": activity.RATING_JUMPS_SQL,
    "win_streaks": activity.WIN_STREAKS_SQL,
    "play_sessions": activity.PLAY_SESSIONS_SQL,
    "time_class_mix_by_period": activity.TIME_CLASS_MIX_BY_PERIOD_SQL,
    "rules_variant_counts": activity.RULES_VARIANT_COUNTS_SQL,
    "head_to_head": matchups.HEAD_TO_HEAD_SQL,
    "opponent_strength": matchups.OPPONENT_STRENGTH_SQL,
    "rating_by_time_class_drift": game_records.RATING_BY_TIME_CLASS_DRIFT_SQL,
    "pgn_outcome_conflicts": game_records.PGN_OUTCOME_CONFLICTS_SQL,
    "upset_wins": matchups.UPSET_WINS_SQL,
    "rating_gap_outcomes": matchups.RATING_GAP_OUTCOMES_SQL,
    "implausible_durations": matchups.IMPLAUSIBLE_DURATIONS_SQL,
    "late_archived_games": matchups.LATE_ARCHIVED_GAMES_SQL,
    "leaderboard_by_time_class": matchups.LEADERBOARD_BY_TIME_CLASS_SQL,
    "cross_tracked_games": matchups.CROSS_TRACKED_GAMES_SQL,
    "player_year_review": year_review.PLAYER_YEAR_REVIEW_SQL,
    "pregame_features": pregame.PREGAME_FEATURES_SQL,
    "opponent_suggestions": suggestions.OPPONENT_SUGGESTIONS_SQL,
    "monthly_game_files": game_files.MONTHLY_GAME_FILES_SQL,
    "erase_players": erasure.ERASE_PLAYERS_SQL,
}
