"""Named tables: contents, declared defaults, repeated publication, and the reports as SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from rookery.operators.reports import best_wins, player_summary, time_class_report
from rookery.plans import named_tables
from rookery.sources.tables import lookup_options, read_table
from tests.conftest import rows_of


@pytest.fixture(scope="module")
def layers(spark, data_dir):
    return [read_table(spark, f"{data_dir}/sf0.01", name) for name in ("raw_games", "games", "player_stats")]


@pytest.fixture(scope="module")
def described(layers):
    return named_tables.publish_layers(*layers).collect()


def test_tables_hold_the_layers(spark, layers, described):
    for name, rows in zip(named_tables.DEFAULTS, layers):
        table = spark.table(f"analytics.{name}")
        assert [(f.name, f.dataType) for f in table.schema] == [(f.name, f.dataType) for f in rows.schema]
        assert rows_of(table.collect()) == rows_of(rows.collect())
        found = [r for r in described if r.table_name == name]
        assert [r.column_name for r in sorted(found, key=lambda r: r.position)] == rows.columns
        assert {r.row_count for r in found} == {rows.count()}
    by_column = {(r.table_name, r.column_name): r for r in described}
    assert by_column["silver_games", "time_class"].default_value == "blitz"
    assert by_column["silver_games", "updated_at"].default_value == "current_timestamp"
    assert by_column["gold_player_stats", "win_rate"].default_value == "0"
    assert by_column["raw_games", "url"].default_value is None
    assert by_column["silver_games", "source_username"].filled == layers[1].where("source_username IS NOT NULL").count()


def test_reports_as_sql(spark, layers, described):
    _, games, stats = layers
    name = {"username": "Kestrel_Maven"}
    assert spark.sql(named_tables.PLAYER_SUMMARY, name).collect() == player_summary(stats).collect() != []
    assert spark.sql(named_tables.TIME_CLASS_REPORT, name).collect() == time_class_report(games).collect() != []
    lower = {"username": "kestrel_maven"}
    assert spark.sql(named_tables.BEST_WINS, lower).collect() == best_wins(games).collect() != []


def test_inserts_get_defaults_and_publishing_replaces(spark, layers, described):
    # A made-up game without most of its columns, and one with an explicit null.
    spark.sql("INSERT INTO analytics.silver_games (game_id) VALUES ('made-up')")
    spark.sql("INSERT INTO analytics.silver_games (game_id, rules) VALUES ('made-up-null', NULL)")
    rows = {r.game_id: r for r in spark.table("analytics.silver_games").where("game_id LIKE 'made-up%'").collect()}
    row = rows["made-up"]
    assert (row.white_rating, row.duration_minutes, row.time_class, row.rules, row.outcome) == (0, 0, "blitz", "chess", "draw")
    assert row.updated_at is not None and row.url is None and rows["made-up-null"].rules is None
    named_tables.publish_layers(*layers)
    assert spark.table("analytics.silver_games").count() == layers[1].count()
    spark.sql("INSERT INTO analytics.silver_games (game_id) VALUES ('made-up')")
    assert spark.table("analytics.silver_games").where("game_id = 'made-up'").first().rules == "chess"
    named_tables.publish_layers(*layers)


def exchanged_scans(plan: str) -> list[str]:
    """Scans of a printed plan that lie below an exchange."""
    found, exchange = [], None
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if exchange is not None and depth <= exchange:
            exchange = None
        if "Exchange" in line and exchange is None:
            exchange = depth
        if "FileScan" in line and exchange is not None:
            found.append(line)
    return found


def test_looking_up_a_few_keys_skips_row_groups(spark, tmp_path):
    # Made-up addresses in random order, so that every row group spans all of them.
    rows = spark.range(0, 200_000, 1, 2).select(F.sha2(F.col("id").cast("string"), 256).alias("url"), "id")
    wanted = [r.url for r in rows.where("id IN (5, 150000)").collect()]
    read = {}
    for name, keys in (("plain", []), ("filtered", ["url"])):
        options = lookup_options(keys) | {"parquet.block.size": str(2**20), "parquet.enable.dictionary": "false"}
        rows.write.options(**options).parquet(f"{tmp_path}/{name}")
        found = spark.read.parquet(f"{tmp_path}/{name}").where(F.col("url").isin(wanted))
        plan = found._jdf.queryExecution().executedPlan()
        assert len(plan.executeCollectPublic()) == 2
        scan = plan.collectLeaves().head()
        read[name] = scan.metrics().apply("numOutputRows").value()
    assert read["plain"] > 100_000 and read["filtered"] < read["plain"] / 3
