"""Preview, filtering and ranking jobs for the player table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last

from brinelab.functions.numeric import all_finite, finite
from brinelab.operators.joins import semi_join
from brinelab.operators.missing import nullify_where
from brinelab.operators.ranking import number_rows, top_k
from brinelab.operators.rows import (
    filter_above_mean,
    head_and_tail,
    slice_rows,
    filter_within_quantiles,
)
from brinelab.operators.shaping import columns_by_type
from brinelab.operators.statistics import describe
from brinelab.sources.tables import read_table

PREVIEW_ROWS = 5
PAGE_ROWS = 50
TOP_TEAMS = 5
HIGH_SCORER_GOALS = 10
LOOKUP_POINTS = 28.9


def head_and_tail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last rows in key order as a preview of the table."""
    players_df = read_table(spark, data_dir, "players").select(
        "player_id", "player_name", "team"
    )
    return head_and_tail(players_df, "player_id", PREVIEW_ROWS).select(
        "section", "place", *players_df.columns
    )


def player_page(spark: SparkSession, data_dir: str, page: int = 2) -> DataFrame:
    """Return one page of the table's text columns in key order. Page numbers start at 1."""
    players_df = read_table(spark, data_dir, "players")
    text_df = players_df.select(
        "player_id", *columns_by_type(players_df, numeric=False)
    )
    return slice_rows(text_df, "player_id", (page - 1) * PAGE_ROWS, PAGE_ROWS)


def player_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and quartiles of player ages, goals and points."""
    return describe(read_table(spark, data_dir, "players").drop("player_id"))


def blank_cell_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the name and age to null for the first rows in key order, and return all rows."""
    players_df = read_table(spark, data_dir, "players").select(
        "player_id", "player_name", "team", finite("base_age")
    )
    cutoff_id = (
        players_df.orderBy("player_id")
        .limit(PREVIEW_ROWS)
        .select(F.max("player_id"))
        .scalar()
    )
    return nullify_where(
        players_df, col("player_id") <= cutoff_id, ["player_name", "base_age"]
    )


def high_scorers_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players with more than ``HIGH_SCORER_GOALS`` goals per game by age descending, nulls last."""
    scorers_df = read_table(spark, data_dir, "players").filter(all_finite(["base_fgm"]))
    scorers_df = scorers_df.filter(col("base_fgm") > HIGH_SCORER_GOALS)
    selected_df = scorers_df.select(
        "player_id", "player_name", finite("player_age"), "base_fgm"
    )
    return number_rows(selected_df, [desc_nulls_last("player_age"), "player_id"])


def players_above_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the players who score more goals than the overall mean."""
    players_df = read_table(spark, data_dir, "players").select(
        "player_id", "player_name", "base_fgm"
    )
    return filter_above_mean(players_df, "base_fgm", "mean_fgm")


def players_quantile_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim outliers by keeping the players between the 5th and 95th percentile of goals."""
    return filter_within_quantiles(
        read_table(spark, data_dir, "players").select("player_id", "base_fgm"),
        "base_fgm",
    )


def top_scoring_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top teams, ranked by the points of their highest-scoring player."""
    players_df = read_table(spark, data_dir, "players").filter(
        all_finite(["base_pts"]) & col("team").isNotNull()
    )
    teams_df = players_df.groupBy("team").agg(F.max("base_pts").alias("max_pts"))
    return top_k(teams_df, [desc("max_pts"), "team"], TOP_TEAMS)


def player_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all players who share a name with a player scoring exactly ``LOOKUP_POINTS``.

    ``first_hit`` flags the lowest ``player_id`` among the players with that score.
    """
    players_df = read_table(spark, data_dir, "players")
    matches_df = players_df.filter(col("base_pts") == LOOKUP_POINTS)
    same_name_df = semi_join(
        players_df.select("player_id", "player_name", "team"),
        matches_df,
        ["player_name"],
    )
    is_first_match = col("player_id") == matches_df.select(F.min("player_id")).scalar()
    return same_name_df.select(
        "player_id", "player_name", "team", is_first_match.alias("first_hit")
    )
