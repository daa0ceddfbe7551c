"""Analytics over online game records (one row per game, with players, ratings and moves).

Expected columns: game_id, rated, created_at, last_move_at (epoch ms), turns,
victory_status, winner, white_id, black_id, white_rating, black_rating, moves,
opening_name. Exports repeat some games verbatim, so most operators take
:func:`unique_games` first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.profile import exact_quantiles
from tidewater.sources.records import field_count, piece_count


def unique_games(games: DataFrame) -> DataFrame:
    """One row per game_id (repeated rows of a game are identical copies)."""
    return games.dropDuplicates(["game_id"])


def duration_minutes() -> Column:
    """(last move - creation) in minutes; null when either stamp is missing."""
    return (F.col("last_move_at") - F.col("created_at")) / 60000.0


def move_count() -> Column:
    """Number of non-empty space-separated tokens of the move list."""
    return F.size(F.regexp_extract_all(F.col("moves"), F.lit("[^ ]+"), 0))


def is_rated() -> Column:
    """True when the rated flag reads 'true' in any letter case."""
    return F.lower(F.col("rated")) == F.lit("true")


def check_count() -> Column:
    """Number of '+' (check) marks in the move list."""
    return F.length("moves") - F.length(F.replace(F.col("moves"), F.lit("+"), F.lit("")))


def utc_month(epoch_ms: str = "created_at") -> Column:
    """'YYYY-MM' of an epoch-milliseconds column in UTC, whatever the session time zone."""
    days = F.floor(F.col(epoch_ms) / 86_400_000).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyy-MM")


def player_entries(games: DataFrame) -> DataFrame:
    """Two rows per game, one per side: player, colour, own rating, winner, turns, created_at."""
    sides = F.array(
        F.struct(F.col("white_id").alias("player"), F.lit("white").alias("colour"),
                 F.col("white_rating").alias("rating")),
        F.struct(F.col("black_id").alias("player"), F.lit("black").alias("colour"),
                 F.col("black_rating").alias("rating")))
    return games.select(F.inline(sides), "winner", "turns", "created_at")


def count_records(games: DataFrame) -> DataFrame:
    """Rows of the export and distinct games among them."""
    return games.agg(F.count("*").alias("records"), F.count_distinct("game_id").alias("games"))


def outcome_counts(games: DataFrame) -> DataFrame:
    """Games per victory status (mate, resign, draw, out of time)."""
    return games.select("game_id", "victory_status").distinct().groupBy("victory_status").agg(F.count("*").alias("games"))


def colour_wins(games: DataFrame, max_gap: int = 100) -> DataFrame:
    """Wins and share per result colour, overall and among games with close ratings.

    The totals are taken over the handful of grouped rows, not over the games.
    """
    close = (F.col("white_rating").isNotNull() & F.col("black_rating").isNotNull()
             & (F.abs(F.col("white_rating") - F.col("black_rating")) <= max_gap))
    per = games.select("game_id", "winner", close.alias("close")).distinct().groupBy("winner").agg(
        F.count("*").alias("wins"), F.count_if("close").alias("close_wins"))
    everything = Window.partitionBy()
    return per.select(
        "winner", "wins", (F.col("wins") / F.sum("wins").over(everything)).alias("share"),
        "close_wins",
        F.try_divide(F.col("close_wins"), F.sum("close_wins").over(everything)).alias("close_share"))


def opening_results(games: DataFrame) -> DataFrame:
    """White wins, black wins and draws per opening name as stored."""
    w = F.col("winner")
    return games.select("game_id", "opening_name", "winner").distinct().groupBy("opening_name").agg(
        F.count_if(w == "white").alias("white_wins"), F.count_if(w == "black").alias("black_wins"),
        F.count_if(w == "draw").alias("draws"))


def verify_turns(games: DataFrame) -> DataFrame:
    """Games whose stated turn count equals, or differs from, the length of the move list."""
    checked = games.select("game_id", F.col("turns").eqNullSafe(move_count()).alias("match")).distinct()
    return checked.agg(F.count("*").alias("games"), F.count_if("match").alias("matching"),
                       F.count_if(~F.col("match")).alias("mismatching"))


def distinct_players_openings(games: DataFrame) -> DataFrame:
    """Exact distinct players (either colour) and openings in one scan.

    Values are tagged by kind and de-duplicated as (kind, value) pairs, which Spark
    does partially on each task before the shuffle.
    """
    tagged = games.select(F.inline(F.array(
        F.struct(F.lit("p").alias("kind"), F.col("white_id").alias("value")),
        F.struct(F.lit("p").alias("kind"), F.col("black_id").alias("value")),
        F.struct(F.lit("o").alias("kind"), F.col("opening_name").alias("value")))))
    uniq = tagged.filter(F.col("value").isNotNull()).distinct()
    return uniq.agg(F.count_if(F.col("kind") == "p").alias("players"),
                    F.count_if(F.col("kind") == "o").alias("openings"))


def approx_distinct_players_openings(games: DataFrame, rsd: float = 0.015) -> DataFrame:
    """HyperLogLog++ estimates of distinct players and openings; one pass, fixed memory.

    With ``rsd=0.015`` each sketch has 2^13 registers (standard error about 1.15%), so
    an error of 5% is more than four standard errors away.
    """
    return games.select(F.explode(F.array("white_id", "black_id")).alias("player"), "opening_name").agg(
        F.approx_count_distinct("player", rsd).alias("players"),
        F.approx_count_distinct("opening_name", rsd).alias("openings"))


def game_summary(games: DataFrame) -> DataFrame:
    """Median duration, turn statistics, rated share and checks in mated games.

    Moves are counted before repeated games are removed, so no move list is shuffled.
    Everything but the median is one aggregate over the games. The exact median comes
    from :func:`tidewater.operators.profile.exact_quantiles`, which never gathers all
    durations in one task, and joins the row as a scalar subquery.
    """
    unique = games.select("game_id", "turns", duration_minutes().alias("minutes"), is_rated().alias("is_rated"),
                          F.when(F.col("victory_status") == "mate", check_count()).alias("checks")).distinct()
    median = exact_quantiles(unique, "minutes", (0.5,), names=["m"]).scalar()
    checks = F.col("checks")
    return unique.agg(
        median.alias("median_duration_min"),
        F.min("turns").alias("min_turns"), F.max("turns").alias("max_turns"),
        F.avg("turns").alias("mean_turns"),
        (F.count_if("is_rated") / F.count("*")).alias("rated_share"),
        F.min(checks).alias("min_checks"), F.max(checks).alias("max_checks"),
        F.avg(checks).alias("mean_checks"))


def approx_duration_quantiles(games: DataFrame, probs=(0.25, 0.5, 0.75), accuracy: int = 10000) -> DataFrame:
    """Quartiles of game duration from a mergeable quantile sketch (rank error <= n / accuracy)."""
    q = F.percentile_approx(duration_minutes(), list(probs), accuracy)
    return unique_games(games).filter(duration_minutes().isNotNull()).agg(q.alias("q")).select(
        *[F.col("q")[i].alias(f"q{int(p * 100)}") for i, p in enumerate(probs)])


def player_records(games: DataFrame) -> DataFrame:
    """Per player over both colours: games, games as white, wins, losses, draws, mean own rating."""
    e = player_entries(unique_games(games))
    won = F.col("winner") == F.col("colour")
    drawn = F.col("winner") == "draw"
    agg = e.groupBy("player").agg(
        F.count("*").alias("games"), F.count_if(F.col("colour") == "white").alias("white_games"),
        F.count_if(won).alias("wins"), F.count_if(drawn).alias("draws"),
        F.avg("rating").alias("mean_rating"))
    return agg.select("player", "games", "white_games", "wins",
                      (F.col("games") - F.col("wins") - F.col("draws")).alias("losses"),
                      "draws", "mean_rating")


def rating_gap_results(games: DataFrame, band_width: int = 100) -> DataFrame:
    """Results by rating difference (white minus black) in bands of ``band_width`` points."""
    diff = F.col("white_rating") - F.col("black_rating")
    band = (F.floor(diff / band_width) * band_width).cast("int")
    w = F.col("winner")
    agg = (unique_games(games).filter(F.col("white_rating").isNotNull() & F.col("black_rating").isNotNull())
           .groupBy(band.alias("band")).agg(
               F.count("*").alias("games"), F.count_if(w == "white").alias("white_wins"),
               F.count_if(w == "black").alias("black_wins"), F.count_if(w == "draw").alias("draws")))
    return agg.withColumn("white_share", F.col("white_wins") / F.col("games"))


def player_monthly_activity(games: DataFrame) -> DataFrame:
    """Games, wins and mean turns per player and calendar month (UTC) of game creation."""
    e = player_entries(unique_games(games))
    return e.groupBy("player", utc_month().alias("month")).agg(
        F.count("*").alias("games"), F.count_if(F.col("winner") == F.col("colour")).alias("wins"),
        F.avg("turns").alias("mean_turns"))


def max_field_count(records: DataFrame, sep: str = ",") -> DataFrame:
    """One row about CSV records with the columns ``first`` (for headers) and ``record``.

    ``max_naive_fields`` splits at every separator, ``max_fields`` leaves those inside quotes
    alone; both look at headers too. ``records`` and ``split_wrongly``, the records for which the two differ, do not count them.
    """
    counted = records.select("first", piece_count(F.col("record"), sep).alias("naive"), field_count(F.col("record"), sep).alias("fields"))
    return counted.agg(F.count_if(~F.col("first")).alias("records"), F.max("naive").alias("max_naive_fields"),
                       F.max("fields").alias("max_fields"),
                       F.count_if(~F.col("first") & (F.col("naive") != F.col("fields"))).alias("split_wrongly"))


def rating_progress(games: DataFrame) -> DataFrame:
    """Per player and UTC month: rated games, own rating at the first and last game, and the change.

    First and last are by creation time, then game id. ``min_by``/``max_by`` are
    combined on every task before the shuffle, so a player with a third of all games
    costs one partial row per task.
    """
    unique = unique_games(games)
    sides = F.array(
        F.struct(F.col("white_id").alias("player"), F.col("white_rating").alias("rating")),
        F.struct(F.col("black_id").alias("player"), F.col("black_rating").alias("rating")))
    e = unique.select(F.inline(sides), "created_at", "game_id").filter(F.col("rating").isNotNull())
    order = F.struct("created_at", "game_id")
    agg = e.groupBy("player", utc_month().alias("month")).agg(
        F.count("*").alias("games"), F.min_by("rating", order).alias("first_rating"),
        F.max_by("rating", order).alias("last_rating"))
    return agg.withColumn("change", F.col("last_rating") - F.col("first_rating"))


def opening_lines(games: DataFrame) -> DataFrame:
    """Games and results of every sequence of moves that starts the opening of a game.

    The opening is the first ``opening_ply`` moves. It is cut out before repeated games
    are removed, so the rest of the moves is not shuffled.
    """
    moves = F.slice(F.regexp_extract_all("moves", F.lit("[^ ]+"), 0), 1, F.greatest("opening_ply", F.lit(0)))
    openings = games.select("game_id", "winner", moves.alias("opening")).distinct().where(F.size("opening") > 0)
    lines = openings.select("winner", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.size("opening")),
        lambda ply: F.array_join(F.slice("opening", 1, ply), " "))).alias("place", "line"))
    return lines.groupBy("line", (F.col("place") + 1).alias("ply")).agg(
        F.count("*").alias("games"), F.count_if(F.col("winner") == "white").alias("white_wins"),
        F.count_if(F.col("winner") == "black").alias("black_wins"), F.count_if(F.col("winner") == "draw").alias("draws"))
