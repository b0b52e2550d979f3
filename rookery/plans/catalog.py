"""Every query as a function of (spark, root): read the tables under ``root``, run it.

``root`` is a folder holding the stored tables as ``<name>.parquet``.  Parameters
have the defaults the reports are usually run with and can be overridden.
Queries that write (the daily run, staging, streams) write below the session's
checkpoint folder, in a new folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.operators import activity, game_records, games_load, matchups, players, raw_audit, reports, validate
from rookery.operators.pregame import pregame_features as features_before_games
from rookery.operators.suggestions import opponent_suggestions as suggest_opponents
from rookery.operators.year_review import player_year_review as review_years
from rookery.plans import layers
from rookery.plans.daily import read_result, run_daily_batch
from rookery.plans.erase import erase_players as erase_from_layers
from rookery.plans.named_tables import publish_layers
from rookery.session import configure, fresh_dir
from rookery.sources import archives
from rookery.sources.game_files import read_month_files, write_month_files
from rookery.sources.staging import write_staging
from rookery.sources.tables import read_table
from rookery.timeutil import DEFAULT_AS_OF


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(configure(spark), root, name)


def _table_file(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


# Ingest -------------------------------------------------------------------------


def archive_request_urls(spark, root, base_url: str = archives.DEFAULT_BASE_URL):
    """Each request checked, with its period and archive address, or 'missing_parameter'."""
    return archives.archive_request_urls(_t(spark, root, "fetch_requests"), base_url)


def deciding_responses(spark, root):
    """Per request, the reply that decides it (highest attempt, then id) and its status."""
    return archives.deciding_responses(_t(spark, root, "archive_responses"), _t(spark, root, "fetch_requests"))


def explode_archives(spark, root):
    """One row per game element of every deciding 'ok' reply, with its position."""
    return archives.explode_archives(_t(spark, root, "archive_responses"), _t(spark, root, "fetch_requests"))


def missing_url_games(spark, root):
    """Quarantine of archive elements without a string url."""
    return archives.missing_url_games(_t(spark, root, "archive_responses"), _t(spark, root, "fetch_requests"))


def fetch_failure_report(spark, root):
    """Requests that ended without a usable archive, with attempts and last status."""
    return archives.fetch_failure_report(_t(spark, root, "archive_responses"), _t(spark, root, "fetch_requests"))


def fetch_schedule(spark, root):
    """Per accepted request: fetch it now, try it again later, give it up, or nothing."""
    return archives.fetch_schedule(_t(spark, root, "fetch_requests"), _t(spark, root, "archive_responses"))


def duplicate_requests(spark, root):
    """Player-months asked for more than once."""
    return archives.duplicate_requests(_t(spark, root, "fetch_requests"))


def landing_duplicates(spark, root):
    """Replies landed more than once, and whether the copies are identical."""
    return archives.landing_duplicates(_t(spark, root, "archive_responses"))


def raw_slice_for_requests(spark, root):
    """Raw documents of the player-month slices the requests name."""
    return archives.raw_slice_for_requests(_t(spark, root, "raw_games"), _t(spark, root, "fetch_requests"))


def extract_to_raw(spark, root, as_of=DEFAULT_AS_OF):
    """The raw layer after the field-level merge of the run's game documents."""
    return layers.extract_to_raw(
        _t(spark, root, "fetch_requests"),
        _t(spark, root, "archive_responses"),
        _t(spark, root, "raw_games"),
        as_of,
    )


def raw_layer_changes(spark, root):
    """What the run's archives change in the raw layer: new documents, and fields added or corrected."""
    return layers.raw_layer_changes(
        _t(spark, root, "fetch_requests"), _t(spark, root, "archive_responses"), _t(spark, root, "raw_games")
    )


def run_summary(spark, root, as_of=DEFAULT_AS_OF):
    """The whole run in one row: times, how requests ended, and games extracted, rejected and loaded."""
    return layers.run_summary(
        _t(spark, root, "fetch_requests"),
        _t(spark, root, "archive_responses"),
        _t(spark, root, "raw_games"),
        as_of,
    )


def publish_tables(spark, root):
    """The layers as SQL tables in the schema analytics, described column by column."""
    return publish_layers(_t(spark, root, "raw_games"), _t(spark, root, "games"), _t(spark, root, "player_stats"))


def run_metrics(spark, root, as_of=DEFAULT_AS_OF):
    """Per request: status and counts extracted, valid, rejected and loaded."""
    return layers.run_metrics(
        _t(spark, root, "fetch_requests"),
        _t(spark, root, "archive_responses"),
        _t(spark, root, "raw_games"),
        as_of,
    )


# Validation and loading ---------------------------------------------------------


def validate_games(spark, root, as_of=DEFAULT_AS_OF):
    """Every raw document with its first failed loading rule, or NULL."""
    return validate.validate_games(_t(spark, root, "raw_games"), as_of)


def valid_games(spark, root, as_of=DEFAULT_AS_OF):
    """Every loadable raw document as a typed game row."""
    return validate.valid_games(_t(spark, root, "raw_games"), as_of)


def _typed_valid(spark, root, as_of):
    return validate.typed_valid(validate.check_games(_t(spark, root, "raw_games"), as_of))


def reject_reason_summary(spark, root, as_of=DEFAULT_AS_OF):
    """Raw documents per period and reject reason ('valid' when loadable)."""
    return validate.reject_reason_summary(_t(spark, root, "raw_games"), as_of)


def constraint_violations(spark, root, as_of=DEFAULT_AS_OF):
    """Loadable games that break a column limit of the games table."""
    return validate.constraint_violations(_typed_valid(spark, root, as_of))


def duplicate_game_ids_in_slice(spark, root, as_of=DEFAULT_AS_OF):
    """Game ids held by several loadable documents of one player-month slice."""
    return validate.duplicate_game_ids_in_slice(_typed_valid(spark, root, as_of))


def validate_and_load_games(spark, root, as_of=DEFAULT_AS_OF):
    """The games table after loading every cleanly loadable slice."""
    return layers.validate_and_load_games(_t(spark, root, "raw_games"), _t(spark, root, "games"), as_of)


def blocked_slices(spark, root, as_of=DEFAULT_AS_OF):
    """Player-month slices a load skips, with the reason."""
    return games_load.blocked_slices(_typed_valid(spark, root, as_of))


def load_player_stats(spark, root, as_of=DEFAULT_AS_OF):
    """Player statistics recomputed from games and upserted into the stored ones."""
    return players.load_player_stats(_t(spark, root, "games"), _t(spark, root, "player_stats"), as_of)


def write_staging_slices(spark, root, as_of=DEFAULT_AS_OF, staging_root: str | None = None):
    """Writes each slice's valid rows as staging; returns rows per written slice."""
    valid = validate.valid_games(_t(spark, root, "raw_games"), as_of)
    manifest = write_staging(spark, valid, staging_root or fresh_dir(spark, "staging"))
    return manifest.select("source_username", "source_period", "rows")


def daily_batch_run(spark, root, as_of=DEFAULT_AS_OF, out_root: str | None = None):
    """Runs extract, load and statistics for all requests; returns the final statistics."""
    result = run_daily_batch(
        spark,
        _t(spark, root, "fetch_requests"),
        _t(spark, root, "archive_responses"),
        _t(spark, root, "raw_games"),
        _t(spark, root, "games"),
        _t(spark, root, "player_stats"),
        out_root or fresh_dir(spark, "daily"),
        as_of,
    )
    return read_result(spark, result.player_stats, "player_stats")


# Raw-layer audits ---------------------------------------------------------------


def payload_field_profile(spark, root):
    """Per field path of the raw documents, how often each JSON type occurs."""
    return raw_audit.payload_field_profile(_t(spark, root, "raw_games"))


def result_code_counts(spark, root):
    """Raw result codes per side, as written."""
    return raw_audit.result_code_counts(_t(spark, root, "raw_games"))


def url_game_id_collisions(spark, root):
    """Game ids shared by several distinct urls."""
    return raw_audit.url_game_id_collisions(_t(spark, root, "raw_games"))


def transform_backlog(spark, root):
    """Raw player-month slices never loaded into games."""
    return raw_audit.transform_backlog(_t(spark, root, "raw_games"), _t(spark, root, "games"))


def ownership_changes(spark, root):
    """Games whose raw document now belongs to a different fetched player."""
    return raw_audit.ownership_changes(_t(spark, root, "raw_games"), _t(spark, root, "games"))


def reprocess_candidates(spark, root, as_of=DEFAULT_AS_OF):
    """Raw documents whose typed row is missing, out of date, or should be gone."""
    return raw_audit.reprocess_candidates(_t(spark, root, "raw_games"), _t(spark, root, "games"), as_of)


def opening_stats(spark, root, as_of=DEFAULT_AS_OF):
    """Games and White's result rates per opening of loadable raw documents."""
    return raw_audit.opening_stats(_t(spark, root, "raw_games"), as_of)


def archive_coverage(spark, root):
    """Per fetched player, the archive months present and missing."""
    return raw_audit.archive_coverage(_t(spark, root, "raw_games"))


# Players and reports ------------------------------------------------------------


def player_games(spark, root):
    """Two rows per game, one per named side, outcome from that side's view."""
    return players.player_games(_t(spark, root, "games"))


def player_stats_from_games(spark, root, as_of=DEFAULT_AS_OF):
    """Each player's record over all games."""
    return players.player_stats_from_games(_t(spark, root, "games"), as_of)


def stale_player_stats(spark, root):
    """Stored statistics of players who no longer appear in games."""
    return players.stale_player_stats(_t(spark, root, "player_stats"), _t(spark, root, "games"))


def player_stats_drift(spark, root):
    """Players whose stored statistics differ from the recomputed ones."""
    return players.player_stats_drift(_t(spark, root, "player_stats"), _t(spark, root, "games"))


def case_variant_players(spark, root):
    """Usernames that differ only by letter case."""
    return players.case_variant_players(_t(spark, root, "games"))


def player_summary(spark, root, username: str = "Kestrel_Maven"):
    """One player's headline record from the statistics table."""
    return reports.player_summary(_t(spark, root, "player_stats"), username)


def player_summary_all(spark, root):
    """Every player's headline record."""
    return reports.player_summary_all(_t(spark, root, "player_stats"))


def time_class_report(spark, root, username: str = "Kestrel_Maven"):
    """One fetched player's games per time class, from White's view."""
    return reports.time_class_report(_t(spark, root, "games"), username)


def time_class_report_all(spark, root):
    """The White-view time-class report for every fetched player."""
    return reports.time_class_report_all(_t(spark, root, "games"))


def time_class_report_player_view(spark, root, username: str = "Kestrel_Maven"):
    """One fetched player's time-class report from the player's own side."""
    return reports.time_class_report_player_view(_t(spark, root, "games"), username)


def best_wins(spark, root, username: str = "kestrel_maven", k: int = 10):
    """One fetched player's k wins against the highest-rated opponents."""
    return reports.best_wins(_t(spark, root, "games"), username, k)


def best_wins_all(spark, root, k: int = 10):
    """The k best wins of every fetched player."""
    return reports.best_wins_all(_t(spark, root, "games"), k)


def games_won_by_player(spark, root, username: str = "kestrel_maven"):
    """Every game a player won, with side and opponent."""
    return reports.games_won_by_player(_t(spark, root, "games"), username)


# Activity and matchups ----------------------------------------------------------


def monthly_player_stats(spark, root):
    """Each player's record per calendar month."""
    return activity.monthly_player_stats(_t(spark, root, "games"))


def daily_activity(spark, root):
    """Games, results and minutes per player per day."""
    return activity.daily_activity(_t(spark, root, "games"))


def player_activity_span(spark, root):
    """First and last game, active days and time classes per player."""
    return activity.player_activity_span(_t(spark, root, "games"))


def rating_history(spark, root):
    """First, last, lowest and highest rating per player and month."""
    return activity.rating_history(_t(spark, root, "games"))


def rating_change_per_game(spark, root):
    """Each side's rating change since the player's previous game of the class."""
    return activity.rating_change_per_game(_t(spark, root, "games"))


def rating_jumps(spark, root, threshold: int = 400):
    """Games where a known rating moved at least ``threshold``."""
    return activity.rating_jumps(_t(spark, root, "games"), threshold)


def win_streaks(spark, root):
    """Longest and current winning run per player."""
    return activity.win_streaks(_t(spark, root, "games"))


def play_sessions(spark, root, gap_minutes: int = 30):
    """Sessions of play per player, split at breaks over ``gap_minutes``."""
    return activity.play_sessions(_t(spark, root, "games"), gap_minutes)


def time_class_mix_by_period(spark, root):
    """Games per month and time class, with shares."""
    return activity.time_class_mix_by_period(_t(spark, root, "games"))


def rules_variant_counts(spark, root):
    """Games per month and rules value."""
    return activity.rules_variant_counts(_t(spark, root, "games"))


def head_to_head(spark, root):
    """Record of every pair of players who met."""
    return matchups.head_to_head(_t(spark, root, "games"))


def opponent_strength(spark, root):
    """Mean opponent rating and score rate per player."""
    return matchups.opponent_strength(_t(spark, root, "games"))


def performance_vs_expectation(spark, root):
    """Actual against Elo-expected score per player."""
    return matchups.performance_vs_expectation(_t(spark, root, "games"))


def upset_wins(spark, root, min_gap: int = 200):
    """Wins over an opponent rated at least ``min_gap`` higher."""
    return matchups.upset_wins(_t(spark, root, "games"), min_gap)


def accuracy_summary(spark, root, as_of=DEFAULT_AS_OF):
    """Each player's mean move accuracy over the loadable documents that record one."""
    return game_records.accuracy_summary(_t(spark, root, "raw_games"), as_of)


def tournament_games(spark, root, as_of=DEFAULT_AS_OF):
    """Each player's results in every tournament that loadable documents link to."""
    return game_records.tournament_games(_t(spark, root, "raw_games"), as_of)


def account_names(spark, root, as_of=DEFAULT_AS_OF):
    """The names each player account has used, to join records split over several names."""
    return game_records.account_names(_t(spark, root, "raw_games"), as_of)


def opening_explorer(spark, root, depth: int = 6):
    """How many games followed each sequence of first moves, and how they ended."""
    return game_records.opening_explorer(_t(spark, root, "games"), depth)


def rating_by_time_class_drift(spark, root, threshold: int = 100):
    """Players whose ratings in different time classes lie far apart within one month."""
    return game_records.rating_by_time_class_drift(_t(spark, root, "games"), threshold)


def pgn_outcome_conflicts(spark, root):
    """Typed games whose outcome contradicts the result in their own move record."""
    return game_records.pgn_outcome_conflicts(_t(spark, root, "games"))


def load_requested_slices(spark, root, as_of=DEFAULT_AS_OF):
    """The games table after loading only the player-months that accepted requests name."""
    slices = archives.archive_request_urls(_t(spark, root, "fetch_requests")).where("request_error IS NULL")
    named = slices.select(F.col("username").alias("source_username"), "source_period").distinct()
    return layers.validate_and_load_games(_t(spark, root, "raw_games"), _t(spark, root, "games"), as_of, named)


def rating_gap_outcomes(spark, root):
    """White's result rates per 100-point rating-difference band."""
    return matchups.rating_gap_outcomes(_t(spark, root, "games"))


def implausible_durations(spark, root, max_live_minutes: int = 180):
    """Games with a negative or implausibly long duration."""
    return matchups.implausible_durations(_t(spark, root, "games"), max_live_minutes)


def late_archived_games(spark, root):
    """Games whose end month differs from their archive period."""
    return matchups.late_archived_games(_t(spark, root, "games"))


def cross_tracked_games(spark, root):
    """Games between two fetched players."""
    return matchups.cross_tracked_games(_t(spark, root, "games"))


def leaderboard_by_time_class(spark, root, k: int = 10):
    """Top k players per time class by their latest rating."""
    return matchups.leaderboard_by_time_class(_t(spark, root, "games"), k)


def player_year_review(spark, root):
    """Each player's year: record, days played, favourite time class and opponent, best win, longest run."""
    return review_years(_t(spark, root, "games"))


def pregame_features(spark, root):
    """Per game, both players' records from the games finished before it began."""
    return features_before_games(_t(spark, root, "games"))


def opponent_suggestions(spark, root, k: int = 5):
    """Per player and time class, the k players of closest rating they have never met."""
    return suggest_opponents(_t(spark, root, "games"), k)


def monthly_game_files(spark, root):
    """Write every fetched player's games as one PGN file per month; returns the files with their text."""
    return read_month_files(write_month_files(_t(spark, root, "games"), fresh_dir(spark, "game-files")))


def erase_players(spark, root, usernames=("Kestrel_Maven",)):
    """Write the three layers without the given players' personal data; returns the games table."""
    tables = [_t(spark, root, name) for name in ("raw_games", "games", "player_stats")]
    return erase_from_layers(*tables, usernames, fresh_dir(spark, "erased-layers"))["games"]


# Graphs, sketches and models ----------------------------------------------------


def opponent_components(spark, root):
    """Players grouped into connected components of who played whom."""
    from rookery.operators import graph

    return graph.opponent_components(_t(spark, root, "games"))


def player_pagerank(spark, root):
    """PageRank of players over loser-to-winner edges."""
    from rookery.operators import graph

    return graph.player_pagerank(_t(spark, root, "games"))


def approx_distinct_opponents(spark, root):
    """Estimated number of distinct opponents per player."""
    from rookery.operators import sketches

    return sketches.approx_distinct_opponents(_t(spark, root, "games"))


def approx_distinct_players_per_period(spark, root):
    """Estimated number of distinct players per month."""
    from rookery.operators import sketches

    return sketches.approx_distinct_players_per_period(_t(spark, root, "games"))


def approx_rating_quantiles(spark, root):
    """Approximate rating percentiles per time class."""
    from rookery.operators import sketches

    return sketches.approx_rating_quantiles(_t(spark, root, "games"))


def stratified_game_sample(spark, root, fraction: float = 0.01, seed: int = 42):
    """A reproducible sample of games at the same rate in every time class."""
    from rookery.operators import sketches

    return sketches.sample_games(_t(spark, root, "games"), fraction, seed)


def outcome_model(spark, root):
    """Outcome probabilities for later games from a model trained on earlier ones."""
    from rookery.operators import model

    return model.outcome_model(_t(spark, root, "games"))


# Streams ------------------------------------------------------------------------


def _stream_dirs(spark, purpose):
    base = fresh_dir(spark, purpose)
    return f"{base}/out", f"{base}/checkpoint"


def stream_reject_monitor(spark, root, as_of=DEFAULT_AS_OF):
    """Reject counts per period and reason, kept by a stream over the raw layer."""
    from rookery.streaming import monitors

    out, ck = _stream_dirs(spark, "reject-monitor")
    return monitors.run_reject_monitor(configure(spark), _table_file(root, "raw_games"), out, ck, as_of)


def stream_hourly_game_counts(spark, root, as_of=DEFAULT_AS_OF):
    """Loadable games per hour and time class, kept by a stream over the raw layer."""
    from rookery.streaming import monitors

    out, ck = _stream_dirs(spark, "hourly-counts")
    return monitors.run_hourly_counts(configure(spark), _table_file(root, "raw_games"), out, ck, as_of)


def stream_player_stats(spark, root, as_of=DEFAULT_AS_OF):
    """Player statistics over current game versions, kept by a stream over the raw layer."""
    from rookery.streaming import monitors

    out, ck = _stream_dirs(spark, "player-stats")
    return monitors.run_player_stats(configure(spark), _table_file(root, "raw_games"), out, ck, as_of)


def stream_raw_upsert(spark, root, as_of=DEFAULT_AS_OF):
    """The raw layer kept current by a stream over landed replies."""
    from rookery.streaming import refresh

    out, ck = _stream_dirs(spark, "raw-upsert")
    raw = _t(spark, root, "raw_games")
    final = refresh.run_refresh(
        spark, _table_file(root, "archive_responses"), _t(spark, root, "fetch_requests"),
        raw, None, None, out, ck, as_of,
    )
    return refresh.read_final(spark, final, "raw_games", raw)


def incremental_refresh_stream(spark, root, as_of=DEFAULT_AS_OF):
    """All three layers kept current by a stream over landed replies; returns statistics."""
    from rookery.streaming import refresh

    out, ck = _stream_dirs(spark, "refresh")
    stats = _t(spark, root, "player_stats")
    final = refresh.run_refresh(
        spark, _table_file(root, "archive_responses"), _t(spark, root, "fetch_requests"),
        _t(spark, root, "raw_games"), _t(spark, root, "games"), stats, out, ck, as_of,
    )
    return refresh.read_final(spark, final, "player_stats", stats)


def incremental_refresh_slices(spark, root, as_of=DEFAULT_AS_OF):
    """The layers kept current by a stream that reloads only the player-months of each window's replies."""
    from rookery.streaming import refresh

    out, ck = _stream_dirs(spark, "slice-refresh")
    stats = _t(spark, root, "player_stats")
    final = refresh.run_slice_refresh(
        spark, _table_file(root, "archive_responses"), _t(spark, root, "fetch_requests"),
        _t(spark, root, "raw_games"), _t(spark, root, "games"), stats, out, ck, as_of,
    )
    return refresh.read_final(spark, final, "player_stats", stats)


def loaded_player_stats(spark, root, as_of=DEFAULT_AS_OF):
    """Load the raw layer into games, then compute every player's statistics."""
    new_games = layers.validate_and_load_games(_t(spark, root, "raw_games"), _t(spark, root, "games"), as_of)
    return players.player_stats_from_games(new_games, as_of)


def stream_best_wins(spark, root):
    """Every fetched player's ten best wins, kept up to date from games read as a stream."""
    from rookery.streaming import monitors

    out, ck = _stream_dirs(spark, "best-wins")
    return monitors.run_best_wins(configure(spark), _table_file(root, "games"), out, ck)
