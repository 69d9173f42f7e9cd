"""Attaching agent attributes from the roster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import truncated_long
from ..functions.text import default_if_blank
from ..settings import UNASSIGNED_AGENT, UNKNOWN
from .dedupe import keep_latest


def latest_roster(roster: DataFrame) -> DataFrame:
    """One line per agent id: the one with the greatest ``roster_seq``."""
    return keep_latest(roster, ["agent_id"], "roster_seq")


def lookup_roster(cases: DataFrame, roster: DataFrame) -> DataFrame:
    """Add ``team`` and ``manager`` of each case's agent; the latest roster line wins.

    The unassigned agent and ids missing from the roster get team and manager unknown;
    a roster line for the unassigned id is ignored. Team is copied as given; a blank
    manager becomes unknown. Repeated roster lines never multiply cases.
    """
    dim = (
        latest_roster(roster.select("agent_id", "team", "manager", "roster_seq"))
        .where(F.col("agent_id") != F.lit(UNASSIGNED_AGENT))
        .select(
            F.col("agent_id").alias("__agent"),
            F.col("team").alias("__team"),
            F.col("manager").alias("__manager"),
            F.lit(True).alias("__hit"),
        )
    )
    joined = cases.join(dim, F.col("agent_id") == F.col("__agent"), "left")
    hit = F.col("__hit").isNotNull()
    return joined.withColumns(
        {
            "team": F.when(hit, F.col("__team")).otherwise(F.lit(UNKNOWN)),
            "manager": F.when(hit, default_if_blank(F.col("__manager"), UNKNOWN)).otherwise(F.lit(UNKNOWN)),
        }
    ).drop("__agent", "__team", "__manager", "__hit")


def join_agent_dimension(cases: DataFrame, roster: DataFrame) -> DataFrame:
    """Left equi-join of cases to every roster line of their agent id (the analyst join).

    Repeated roster lines multiply cases. Missing values default to team and manager
    unknown (an empty team stays empty) and tenure 0. Replaces any team and manager the
    cases already carry.
    """
    dim = roster.select(
        F.col("agent_id").alias("__agent"),
        F.col("team").alias("__team"),
        F.col("manager").alias("__manager"),
        truncated_long(F.col("tenure_months")).alias("__tenure"),
    )
    base = cases.drop("team", "manager", "tenure_months")
    joined = base.join(dim, F.col("agent_id") == F.col("__agent"), "left")
    return joined.withColumns(
        {
            "team": F.coalesce(F.col("__team"), F.lit(UNKNOWN)),
            "manager": F.coalesce(F.col("__manager"), F.lit(UNKNOWN)),
            "tenure_months": F.coalesce(F.col("__tenure"), F.lit(0).cast("long")),
        }
    ).drop("__agent", "__team", "__manager", "__tenure")


def unmapped_agents(cleaned: DataFrame, roster: DataFrame) -> DataFrame:
    """Agent ids of cleaned cases that equal no roster agent id, plus the unassigned id.

    Case rows are aggregated per agent first (map-side combined), so only one row per
    agent meets the roster in the anti-join.
    """
    per_agent = cleaned.groupBy("agent_id").agg(
        F.count("*").alias("case_rows"),
        F.count("created_ts").alias("dated_case_rows"),
    )
    ids = roster.select(F.col("agent_id").alias("__agent")).distinct()
    mapped = per_agent.join(ids, F.col("agent_id") == F.col("__agent"), "left").where(
        F.col("__agent").isNull() | (F.col("agent_id") == F.lit(UNASSIGNED_AGENT))
    )
    return mapped.select("agent_id", "case_rows", "dated_case_rows")


def default_agent(cases: DataFrame) -> DataFrame:
    """Blank agent ids become the unassigned agent."""
    return cases.withColumn("agent_id", default_if_blank(F.col("agent_id"), UNASSIGNED_AGENT))
