"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import pytest

from rookery.plans import catalog


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(spark, data_dir):
    # Cached tables would replace the scans these tests look at.
    spark.catalog.clearCache()
    return f"{data_dir}/sf0.01"


def test_player_stats_scan_games_once_without_pgn(spark, root):
    plan = plan_of(catalog.player_stats_from_games(spark, root))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert len(scans) == 1
    assert "pgn" not in scans[0] and "url" not in scans[0]


def test_report_filter_reaches_the_scan(spark, root):
    plan = plan_of(catalog.time_class_report(spark, root))
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    assert "PushedFilters: [IsNotNull(source_username), EqualTo(source_username,Kestrel_Maven)]" in scan


@pytest.mark.parametrize("name", ["best_wins_all", "leaderboard_by_time_class"])
def test_top_k_limits_before_the_shuffle(spark, root, name):
    assert "WindowGroupLimit" in plan_of(getattr(catalog, name)(spark, root))


@pytest.mark.parametrize(
    "name",
    ["validate_games", "valid_games", "player_stats_from_games", "head_to_head", "win_streaks",
     "extract_to_raw", "deciding_responses", "payload_field_profile"],
)
def test_no_python_in_batch_queries(spark, root, name):
    plan = plan_of(getattr(catalog, name)(spark, root))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert operator not in plan


def test_no_cartesian_products(spark, root):
    for name in ("payload_field_profile", "cross_tracked_games", "archive_coverage", "stale_player_stats"):
        plan = plan_of(getattr(catalog, name)(spark, root))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
