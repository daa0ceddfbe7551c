"""Jobs over the online game export ``chess_games``.

The SQL constants state each result in DuckDB's dialect over a view ``chess_games``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import games as ops
from tidewater.operators.profile import exact_quantiles
from tidewater.session import read_table, work_path
from tidewater.sources.files import read_columnar, read_csv, write_columnar
from tidewater.sources.records import csv_records, field_count


def _games(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "chess_games")


# One row per game_id.
_UNIQUE = "(SELECT * FROM chess_games QUALIFY row_number() OVER (PARTITION BY game_id) = 1)"

CHESS_ROW_COUNT_SQL = "SELECT count(*) AS records, count(DISTINCT game_id) AS games FROM chess_games"


def chess_row_count(spark: SparkSession, table_dir: str) -> DataFrame:
    """Records in the export and distinct games among them."""
    return ops.count_records(_games(spark, table_dir))


OUTCOME_COUNTS_SQL = f"SELECT victory_status, count(*) AS games FROM {_UNIQUE} GROUP BY 1"


def outcome_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Games per victory status."""
    return ops.outcome_counts(_games(spark, table_dir))


COLOUR_WINS_SQL = f"""
    SELECT winner, wins, wins / sum(wins) OVER () AS share, close_wins,
           CASE WHEN sum(close_wins) OVER () > 0 THEN close_wins / sum(close_wins) OVER () END AS close_share
    FROM (SELECT winner, count(*) AS wins,
                 count(*) FILTER (WHERE white_rating IS NOT NULL AND black_rating IS NOT NULL
                                  AND abs(white_rating - black_rating) <= 100) AS close_wins
          FROM {_UNIQUE} GROUP BY winner)"""


def colour_wins(spark: SparkSession, table_dir: str, max_gap: int = 100) -> DataFrame:
    """Wins and share per result colour, overall and among close-rated games."""
    return ops.colour_wins(_games(spark, table_dir), max_gap)


OPENING_RESULTS_SQL = f"""
    SELECT opening_name, count(*) FILTER (WHERE winner = 'white') AS white_wins,
           count(*) FILTER (WHERE winner = 'black') AS black_wins,
           count(*) FILTER (WHERE winner = 'draw') AS draws
    FROM {_UNIQUE} GROUP BY opening_name"""


def opening_results(spark: SparkSession, table_dir: str) -> DataFrame:
    """White wins, black wins and draws per opening."""
    return ops.opening_results(_games(spark, table_dir))


VERIFY_TURNS_SQL = f"""
    SELECT count(*) AS games, count(*) FILTER (WHERE m) AS matching, count(*) FILTER (WHERE NOT m) AS mismatching
    FROM (SELECT turns IS NOT DISTINCT FROM len(regexp_extract_all(moves, '[^ ]+')) AS m FROM {_UNIQUE})"""


def verify_turns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stated turn counts checked against the move lists."""
    return ops.verify_turns(_games(spark, table_dir))


DISTINCT_PLAYERS_OPENINGS_SQL = """
    SELECT (SELECT count(DISTINCT p) FROM (SELECT white_id AS p FROM chess_games
                                           UNION ALL SELECT black_id FROM chess_games)) AS players,
           (SELECT count(DISTINCT opening_name) FROM chess_games) AS openings"""


def distinct_players_openings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact distinct players of either colour, and distinct openings."""
    return ops.distinct_players_openings(_games(spark, table_dir))


def approx_distinct_players(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sketch-based distinct players and openings, for exports too large for exact counts."""
    return ops.approx_distinct_players_openings(_games(spark, table_dir))


CHESS_GAME_SUMMARY_SQL = f"""
    SELECT quantile_cont((last_move_at - created_at) / 60000.0, 0.5) AS median_duration_min,
           min(turns) AS min_turns, max(turns) AS max_turns, avg(turns) AS mean_turns,
           count(*) FILTER (WHERE lower(rated) = 'true') / count(*) AS rated_share,
           CAST(min(c) AS INTEGER) AS min_checks, CAST(max(c) AS INTEGER) AS max_checks, avg(c) AS mean_checks
    FROM (SELECT *, CASE WHEN victory_status = 'mate'
                         THEN length(moves) - length(replace(moves, '+', '')) END AS c FROM {_UNIQUE})"""


def chess_game_summary_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """One-pass summary: median duration, turn statistics, rated share, checks in mated games."""
    return ops.game_summary(_games(spark, table_dir))


def approx_duration_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Approximate quartiles of game duration in minutes."""
    return ops.approx_duration_quantiles(_games(spark, table_dir))


_ENTRIES = f"""
    (SELECT white_id AS player, 'white' AS colour, white_rating AS rating, winner, turns, created_at FROM {_UNIQUE}
     UNION ALL
     SELECT black_id, 'black', black_rating, winner, turns, created_at FROM {_UNIQUE})"""

PLAYER_RECORDS_SQL = f"""
    SELECT player, count(*) AS games, count(*) FILTER (WHERE colour = 'white') AS white_games,
           count(*) FILTER (WHERE winner = colour) AS wins,
           count(*) - count(*) FILTER (WHERE winner = colour) - count(*) FILTER (WHERE winner = 'draw') AS losses,
           count(*) FILTER (WHERE winner = 'draw') AS draws, avg(rating) AS mean_rating
    FROM {_ENTRIES} GROUP BY player"""


def player_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per player over both colours: games, wins, losses, draws and mean own rating."""
    return ops.player_records(_games(spark, table_dir))


RATING_GAP_RESULTS_SQL = f"""
    SELECT CAST(floor((white_rating - black_rating) / 100) * 100 AS INTEGER) AS band, count(*) AS games,
           count(*) FILTER (WHERE winner = 'white') AS white_wins,
           count(*) FILTER (WHERE winner = 'black') AS black_wins,
           count(*) FILTER (WHERE winner = 'draw') AS draws,
           count(*) FILTER (WHERE winner = 'white') / count(*) AS white_share
    FROM {_UNIQUE} WHERE white_rating IS NOT NULL AND black_rating IS NOT NULL GROUP BY 1"""


def rating_gap_results(spark: SparkSession, table_dir: str) -> DataFrame:
    """Results by 100-point band of rating difference."""
    return ops.rating_gap_results(_games(spark, table_dir))


PLAYER_MONTHLY_ACTIVITY_SQL = f"""
    SELECT player, strftime(make_timestamp(CAST(created_at * 1000 AS BIGINT)), '%Y-%m') AS month,
           count(*) AS games, count(*) FILTER (WHERE winner = colour) AS wins, avg(turns) AS mean_turns
    FROM {_ENTRIES} GROUP BY 1, 2"""


def player_monthly_activity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Games, wins and mean turns per player and month."""
    return ops.player_monthly_activity(_games(spark, table_dir))


COLUMNAR_ROUND_TRIP_SQL = "SELECT * FROM chess_games"


def columnar_round_trip(spark: SparkSession, table_dir: str, out_dir: str | None = None,
                        partition_by: str = "victory_status") -> DataFrame:
    """Store the games as a Parquet folder partitioned by one column and scan it back.

    Folder names turn an empty value into null and "01" into 1, so the folders are named
    by a copy of the column and its values stay in the files.
    """
    games = _games(spark, table_dir)
    out = out_dir or work_path(spark, "chess_columnar")
    write_columnar(games.withColumn("folder", F.col(partition_by)), out, "parquet", partition_by=["folder"])
    back = read_columnar(spark, out, "parquet")
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in games.schema.fields])


#: Declared schema of a game export, in file order.
GAME_SCHEMA = ("game_id string, rated string, created_at double, last_move_at double, turns int, "
               "victory_status string, winner string, increment_code string, white_id string, "
               "white_rating int, black_id string, black_rating int, moves string, opening_eco string, "
               "opening_name string, opening_ply int")
GAME_COLUMNS = [part.split()[0] for part in GAME_SCHEMA.split(", ")]


def ingest_game_csv(spark: SparkSession, csv_path: str, out_dir: str, quarantine_dir: str) -> DataFrame:
    """Ingest raw game export CSV files with one common header into a typed Parquet table.

    Columns are found by their names in the header, in any order; other columns are
    left out, and a missing one is an error. Records keep their text, so bad ones can be kept as
    they are: those whose number of fields is not that of the header, and those with a
    value that its column's type cannot hold, go to the quarantine folder with the reason.
    Returns the typed games as stored.
    """
    names = read_csv(spark, csv_path).columns
    missing = set(GAME_COLUMNS) - set(names)
    if missing:
        raise ValueError(f"columns missing in {csv_path}: {sorted(missing)}")
    raw = F.from_csv("record", ", ".join(f"`{name}` string" for name in names), {"quote": '"', "escape": '"'})
    records = csv_records(spark, csv_path).where("NOT first").select(
        F.col("record").alias("value"), field_count(F.col("record")).alias("fields"), raw.alias("raw"))
    typed = [(F.col("raw")[name], F.col("raw")[name].try_cast(kind).alias(name))
             for name, kind in map(str.split, GAME_SCHEMA.split(", "))]
    unparsed = F.lit(False)
    for text, value in typed:
        unparsed |= text.isNotNull() & value.isNull()
    checked = records.withColumn(
        "reason", F.when(F.col("fields") != len(names), "field_count").when(unparsed, "value"))
    checked.where("reason IS NULL").select(*[value for _, value in typed]).write.mode("errorifexists").parquet(out_dir)
    checked.where("reason IS NOT NULL").drop("raw").write.mode("errorifexists").parquet(quarantine_dir)
    return spark.read.parquet(out_dir)


def game_csv_field_counts(spark: SparkSession, csv_path: str) -> DataFrame:
    """Records of a game export in CSV, and the most fields on one, split at every comma and with quotes respected."""
    return ops.max_field_count(csv_records(spark, csv_path))


OPENING_POPULARITY_BY_MONTH_SQL = f"""
    SELECT month, opening_name, games, games / sum(games) OVER (PARTITION BY month) AS share
    FROM (SELECT strftime(make_timestamp(CAST(created_at * 1000 AS BIGINT)), '%Y-%m') AS month, opening_name,
                 count(*) AS games
          FROM {_UNIQUE} GROUP BY 1, 2)"""


def opening_popularity_by_month(spark: SparkSession, table_dir: str) -> DataFrame:
    """Games per opening and calendar month (UTC) of creation, with the opening's share of the month.

    The share is taken over the grouped (month, opening) rows, partitioned by month.
    """
    unique = ops.unique_games(_games(spark, table_dir))
    counts = unique.groupBy(ops.utc_month().alias("month"), "opening_name").agg(F.count("*").alias("games"))
    return counts.withColumn("share", F.col("games") / F.sum("games").over(Window.partitionBy("month")))


GAME_DURATION_EXACT_QUARTILES_SQL = f"""
    SELECT quantile_cont(d, 0.25) AS q25, quantile_cont(d, 0.5) AS q50, quantile_cont(d, 0.75) AS q75
    FROM (SELECT (last_move_at - created_at) / 60000.0 AS d FROM {_UNIQUE})"""


def game_duration_exact_quartiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact interpolated quartiles of game duration in minutes, each game once.

    Computed by a sketch pass that brackets each quartile and an exact pass over the
    bracket only, so no task holds all durations however large the export.
    """
    return exact_quantiles(ops.unique_games(_games(spark, table_dir)), ops.duration_minutes())


PLAYER_RATING_PROGRESS_SQL = f"""
    SELECT player, month, count(*) AS games,
           arg_min(rating, {{'t': created_at, 'g': game_id}}) AS first_rating,
           arg_max(rating, {{'t': created_at, 'g': game_id}}) AS last_rating,
           arg_max(rating, {{'t': created_at, 'g': game_id}}) - arg_min(rating, {{'t': created_at, 'g': game_id}}) AS change
    FROM (SELECT white_id AS player, white_rating AS rating, created_at, game_id FROM {_UNIQUE}
          UNION ALL SELECT black_id, black_rating, created_at, game_id FROM {_UNIQUE}) e,
         LATERAL (SELECT strftime(make_timestamp(CAST(created_at * 1000 AS BIGINT)), '%Y-%m') AS month)
    WHERE rating IS NOT NULL GROUP BY player, month"""


def player_rating_progress(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per player and month: rated games, rating at the first and last game, and the change."""
    return ops.rating_progress(_games(spark, table_dir))


OPENING_EXPLORER_SQL = f"""
    SELECT array_to_string(opening[1:ply], ' ') AS line, CAST(ply AS INTEGER) AS ply, count(*) AS games,
           count(*) FILTER (WHERE winner = 'white') AS white_wins,
           count(*) FILTER (WHERE winner = 'black') AS black_wins, count(*) FILTER (WHERE winner = 'draw') AS draws
    FROM (SELECT winner, opening, unnest(range(1, len(opening) + 1)) AS ply
          FROM (SELECT winner, regexp_extract_all(moves, '[^ ]+')[1:opening_ply] AS opening
                FROM {_UNIQUE} WHERE opening_ply > 0))
    GROUP BY 1, 2"""


def opening_explorer(spark: SparkSession, table_dir: str) -> DataFrame:
    """Opening book: how often each sequence of opening moves was played, and how those games ended."""
    return ops.opening_lines(_games(spark, table_dir))
