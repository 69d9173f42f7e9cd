"""The agent roster as a dated history, and each case's team at the time of its creation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import default_if_blank
from ..operators.dedupe import keep_latest
from ..settings import UNASSIGNED_AGENT, UNKNOWN


def roster_history(lines: DataFrame) -> DataFrame:
    """Roster lines with a start date ``valid_from`` as periods that don't overlap, with ``valid_to`` as their last day.

    A line holds until the day before the agent's next start date; the last one has no end. Of
    lines that start on one date, the one with the greatest ``roster_seq`` holds. Lines without
    an agent or start date are left out.
    """
    dated = lines.where("agent_id is not null and valid_from is not null")
    following = F.lead("valid_from").over(Window.partitionBy("agent_id").orderBy("valid_from"))
    return keep_latest(dated, ["agent_id", "valid_from"], "roster_seq").withColumn("valid_to", F.date_sub(following, 1))


def credit_teams(cases: DataFrame, history: DataFrame) -> DataFrame:
    """``cases`` with valid_from, team and manager of the roster line in force on the date of ``created_ts``.

    The line is looked up once for each agent and day on which the agent has cases: these days and
    the lines' start dates are put in one order, and the last line before each day is carried
    forward. So cases are never paired with all lines of their agent, and an agent with a large
    share of the cases doesn't end in one task. The unassigned agent, cases without a creation
    time and those before the agent's first line get team and manager unknown.
    """
    day = F.to_date("created_ts")
    agents = F.when(F.col("agent_id") != UNASSIGNED_AGENT, F.col("agent_id"))
    days = cases.select(agents.alias("agent_id"), day.alias("day")).where("agent_id is not null and day is not null").distinct()
    starts = history.select("agent_id", F.col("valid_from").alias("day"), F.struct("valid_from", "team", "manager").alias("line"))
    # On the day that a line starts it is in force already, so it sorts before that day's cases.
    order = Window.partitionBy("agent_id").orderBy("day", F.col("line").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    carried = days.unionByName(starts, allowMissingColumns=True).select("agent_id", "day", "line", F.last("line", ignorenulls=True).over(order).alias("held"))
    in_force = carried.where("line is null and held is not null").select(F.col("agent_id").alias("__agent"), F.col("day").alias("__day"), "held")
    joined = cases.drop("valid_from", "team", "manager").join(in_force, (F.col("agent_id") == F.col("__agent")) & (day == F.col("__day")), "left")
    found = F.col("held").isNotNull()
    return joined.withColumns(
        {
            "valid_from": F.col("held.valid_from"),
            "team": F.when(found, F.col("held.team")).otherwise(UNKNOWN),
            "manager": F.when(found, default_if_blank(F.col("held.manager"), UNKNOWN)).otherwise(UNKNOWN),
        }
    ).drop("__agent", "__day", "held")
