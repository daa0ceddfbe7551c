import os

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck_rows
from tidewater.operators import games as ops
from tidewater.plans import chess

CASES = [
    (chess.chess_row_count, chess.CHESS_ROW_COUNT_SQL),
    (chess.outcome_counts, chess.OUTCOME_COUNTS_SQL),
    (chess.colour_wins, chess.COLOUR_WINS_SQL),
    (chess.opening_results, chess.OPENING_RESULTS_SQL),
    (chess.verify_turns, chess.VERIFY_TURNS_SQL),
    (chess.distinct_players_openings, chess.DISTINCT_PLAYERS_OPENINGS_SQL),
    (chess.chess_game_summary_job, chess.CHESS_GAME_SUMMARY_SQL),
    (chess.player_records, chess.PLAYER_RECORDS_SQL),
    (chess.rating_gap_results, chess.RATING_GAP_RESULTS_SQL),
    (chess.player_monthly_activity, chess.PLAYER_MONTHLY_ACTIVITY_SQL),
    (chess.columnar_round_trip, chess.COLUMNAR_ROUND_TRIP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_chess_jobs_match_sql(spark, request, which, job, sql):
    table_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, table_dir), table_dir, sql)


def test_approx_distinct_within_five_percent(spark, mid_dir):
    got = chess.approx_distinct_players(spark, mid_dir).first()
    exact = duck_rows(mid_dir, chess.DISTINCT_PLAYERS_OPENINGS_SQL)[0]
    assert abs(got["players"] - exact[0]) <= 0.05 * exact[0]
    assert abs(got["openings"] - exact[1]) <= 0.05 * exact[1]


def test_approx_quartiles_rank_error(spark, mid_dir):
    got = chess.approx_duration_quantiles(spark, mid_dir).first()
    durations = sorted(r[0] for r in duck_rows(mid_dir, f"""
        SELECT (last_move_at - created_at) / 60000.0 FROM {chess._UNIQUE}
        WHERE last_move_at IS NOT NULL AND created_at IS NOT NULL"""))
    n = len(durations)
    assert got["q25"] <= got["q50"] <= got["q75"]
    for q, value in ((0.25, got["q25"]), (0.5, got["q50"]), (0.75, got["q75"])):
        lo = sum(1 for d in durations if d < float(f"{value:.9g}"))
        hi = sum(1 for d in durations if d <= float(f"{value:.9g}"))
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_opening_names_with_commas_and_summary_one_scan(spark):
    rows = [("g1", "TRUE", 0.0, 60000.0, 2, "mate", "white", "a", "b", 1500, 1400, "e4+ e5#", "X, Y"),
            ("g1", "TRUE", 0.0, 60000.0, 2, "mate", "white", "a", "b", 1500, 1400, "e4+ e5#", "X, Y"),
            ("g2", None, 0.0, None, 3, "draw", "draw", "b", "c", 1000, None, "e4  e5", "Z")]
    schema = ("game_id string, rated string, created_at double, last_move_at double, turns int, "
              "victory_status string, winner string, white_id string, black_id string, "
              "white_rating int, black_rating int, moves string, opening_name string")
    games = spark.createDataFrame(rows, schema)
    op = {r["opening_name"]: (r["white_wins"], r["draws"]) for r in ops.opening_results(games).collect()}
    assert op == {"X, Y": (1, 0), "Z": (0, 1)}
    s = ops.game_summary(games).first()
    assert s["median_duration_min"] == 1.0 and s["rated_share"] == 0.5 and s["max_checks"] == 1
    v = ops.verify_turns(games).first()
    assert (v["games"], v["matching"], v["mismatching"]) == (2, 1, 1)
    plan = ops.game_summary(games)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_max_field_count_quote_aware(spark):
    records = spark.createDataFrame([(True, "h1,h2"), (False, 'a,"b,c",d'), (False, "x,y")], "first boolean, record string")
    assert tuple(ops.max_field_count(records).first()) == (2, 4, 3, 1)


def test_csv_ingest_keeps_line_breaks_in_values(spark, tmp_out):
    names = chess.GAME_COLUMNS
    # made-up games whose opening names hold line breaks
    game = ["g1", "True", "1.0", "2.0", "3", "mate", "white", "10+0", "a", "1500", "b", "1400", "e4 e5", "C20", '"King\'s\nPawn, Open"', "2"]
    with open(f"{tmp_out}/games.csv", "w") as file:
        file.write("\n".join([",".join(names), *[",".join([f"g{i}", *game[1:]]) for i in range(5)]]) + "\n")
    typed = chess.ingest_game_csv(spark, f"{tmp_out}/games.csv", f"{tmp_out}/typed", f"{tmp_out}/bad")
    assert sorted((row["game_id"], row["opening_name"]) for row in typed.collect()) == [
        (f"g{i}", "King's\nPawn, Open") for i in range(5)]
    assert tuple(chess.game_csv_field_counts(spark, f"{tmp_out}/games.csv").first()) == (5, 17, 16, 5)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_opening_popularity_by_month(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same_rows(chess.opening_popularity_by_month(spark, d), d, chess.OPENING_POPULARITY_BY_MONTH_SQL)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "mid_dir"])
def test_game_duration_exact_quartiles(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same_rows(chess.game_duration_exact_quartiles(spark, d), d, chess.GAME_DURATION_EXACT_QUARTILES_SQL)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_player_rating_progress(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same_rows(chess.player_rating_progress(spark, d), d, chess.PLAYER_RATING_PROGRESS_SQL)


def test_months_and_hours_ignore_session_time_zone(spark, small_dir):
    from tidewater.plans import messages
    before = {}
    for job in (chess.player_monthly_activity, chess.opening_popularity_by_month, chess.player_rating_progress,
                messages.hourly_message_volume):
        before[job.__name__] = sorted(map(str, job(spark, small_dir).collect()))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        for job in (chess.player_monthly_activity, chess.opening_popularity_by_month,
                    chess.player_rating_progress):
            assert sorted(map(str, job(spark, small_dir).collect())) == before[job.__name__]
        hourly = messages.hourly_message_volume(spark, small_dir).selectExpr(
            "topic", "unix_seconds(hour) AS h", "messages", "senders", "late").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = messages.hourly_message_volume(spark, small_dir).selectExpr(
        "topic", "unix_seconds(hour) AS h", "messages", "senders", "late").collect()
    assert sorted(map(tuple, hourly)) == sorted(map(tuple, utc))
    assert all(r["h"] % 3600 == 0 for r in utc)


def test_csv_ingest_reads_by_header_and_keeps_bad_lines_apart(spark, tmp_out):
    os.mkdir(f"{tmp_out}/csv")
    names = chess.GAME_COLUMNS[::-1] + ["site"]
    # made-up lines: a well-formed game, a truncated line, an extra field, and a rating that is no number
    good = '2,"King\'s Pawn, Open",C20,e4 e5,1400,b,1500,a,10+0,white,mate,3,2.0,1.0,True,g1,home'
    lines = [",".join(names), good, "2,Open,C20", good + ",more", good.replace("1400", "high")]
    for part in "ab":
        with open(f"{tmp_out}/csv/{part}.csv", "w") as file:
            file.write("\n".join(lines) + "\n")
    typed = chess.ingest_game_csv(spark, f"{tmp_out}/csv", f"{tmp_out}/typed", f"{tmp_out}/bad").collect()
    assert [(g["game_id"], g["opening_name"], g["turns"], g["black_rating"]) for g in typed] == [
        ("g1", "King's Pawn, Open", 3, 1400)] * 2
    bad = spark.read.parquet(f"{tmp_out}/bad").collect()
    assert sorted((row["reason"], row["value"]) for row in bad) == sorted(
        [("field_count", lines[2]), ("field_count", lines[3]), ("value", lines[4])] * 2)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_opening_explorer(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same_rows(chess.opening_explorer(spark, d), d, chess.OPENING_EXPLORER_SQL)
