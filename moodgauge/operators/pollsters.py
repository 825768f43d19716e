"""What each pollster adds to approval readings: steady leans, and averages that treat pollsters alike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgauge.operators.polls import expand_to_days, parse_poll_periods, valid_period
from moodgauge.sources.scratch import stored

# Rounds of estimation between two written tables; keeps plans short however many rounds are run.
ROUNDS_PER_TABLE = 5


def pollster_name(name) -> F.Column:
    """A pollster's name for comparing: lower case, outer spaces stripped, NULL when nothing is left."""
    return F.nullif(F.trim(F.lower(name)), F.lit(""))


def pollster_readings(pollster_polls: DataFrame) -> DataFrame:
    """One row per field day of every poll with an approval value."""
    polls = parse_poll_periods(pollster_polls).filter(F.col("approving").isNotNull())
    return expand_to_days(polls.withColumn("pollster", pollster_name(F.col("pollster"))),
                          ("term", "poll_id", "pollster", "approving"))


def poll_house_effects(pollster_polls: DataFrame) -> DataFrame:
    """Per named pollster, how far its readings lie from the mean of all readings of their day and term.

    The daily means are one row per term and day, joined back to the readings, so no day's
    readings are gathered in one task.
    """
    readings = pollster_readings(pollster_polls)
    daily = readings.groupBy("term", "date").agg(F.avg("approving").alias("daily_mean"))
    lean = F.round(F.avg(F.col("approving") - F.col("daily_mean")), 6) + F.lit(0.0)
    return (readings.filter(F.col("pollster").isNotNull()).join(daily, ["term", "date"])
            .groupBy("pollster")
            .agg(F.countDistinct("poll_id").alias("polls"), F.count(F.lit(1)).alias("readings"), lean.alias("house_effect")))


def house_adjusted_approval(pollster_polls: DataFrame, rounds: int = 20) -> DataFrame:
    """Daily approval per term with each pollster's steady lean taken out.

    Leans start at 0. Every round sets each day's level to the mean of its readings less their
    leans, then each pollster's lean to the mean of its readings less their days' levels; after
    the last round the levels are set once more. Readings without a pollster never have a lean.

    Readings are first added up per day and pollster, which is all that the rounds need: that
    table is bounded by the calendar, not by the number of polls.
    """
    cells = stored(pollster_readings(pollster_polls).groupBy("term", "date", "pollster").agg(
        F.count(F.lit(1)).alias("n"), F.sum("approving").alias("total")), "pollster-days")
    named = cells.filter(F.col("pollster").isNotNull())
    leans = named.select("pollster").distinct().withColumn("lean", F.lit(0.0))

    def levels(leans: DataFrame) -> DataFrame:
        lean = F.coalesce(F.col("lean"), F.lit(0.0))
        return cells.join(leans, "pollster", "left").groupBy("term", "date").agg(
            F.sum("n").alias("readings"), (F.sum("total") / F.sum("n")).alias("mean_approving"),
            (F.sum(F.col("total") - F.col("n") * lean) / F.sum("n")).alias("adjusted_approving"))

    for done in range(1, rounds + 1):
        leans = named.join(levels(leans), ["term", "date"]).groupBy("pollster").agg(
            (F.sum(F.col("total") - F.col("n") * F.col("adjusted_approving")) / F.sum("n")).alias("lean"))
        if done % ROUNDS_PER_TABLE == 0:
            leans = stored(leans, "pollster-leans")
    return levels(leans)


def poll_average_trend(pollster_polls: DataFrame, window: int = 30) -> DataFrame:
    """A daily average of each pollster's latest poll, weighted by the people asked.

    A poll is current for its own term on its end date and the following days, ``window`` days in
    all. Of a pollster's current polls only the one that ended last counts (then the greatest id),
    picked by a partially aggregated maximum.
    """
    polls = parse_poll_periods(pollster_polls).withColumn("pollster", pollster_name(F.col("pollster"))).filter(
        valid_period() & F.col("approving").isNotNull() & (F.col("sample_size") > 0) & F.col("pollster").isNotNull())
    current = polls.select("term", "pollster", "end_parsed", "poll_id", "sample_size", "approving",
                           F.explode(F.sequence("end_parsed", F.date_add("end_parsed", window - 1))).alias("date"))
    latest = current.groupBy("term", "date", "pollster").agg(
        F.max(F.struct("end_parsed", "poll_id", "sample_size", "approving")).alias("poll"))
    people = F.col("poll.sample_size")
    return latest.groupBy("term", "date").agg(
        F.count(F.lit(1)).alias("pollsters"), F.sum(people).alias("people"),
        (F.sum(F.col("poll.approving") * people) / F.sum(people)).alias("approving"))
