"""Jobs on polls with a known pollster: steady leans, adjusted approval, a fair daily average."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodgauge.operators import pollsters
from moodgauge.plans import sql_parts as sql
from moodgauge.sources import tables


def poll_house_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each pollster's readings lie above or below the daily mean of all pollsters."""
    return pollsters.poll_house_effects(tables.pollster_polls(spark, data_dir))


def house_adjusted_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily approval with each pollster's steady lean removed."""
    return pollsters.house_adjusted_approval(tables.pollster_polls(spark, data_dir))


def poll_average_trend(spark: SparkSession, data_dir: str, window: int = 30) -> DataFrame:
    """A daily average of each pollster's latest poll, weighted by the people asked."""
    return pollsters.poll_average_trend(tables.pollster_polls(spark, data_dir), window)


# Reference SQL (DuckDB over the landed tables) stating what the jobs above return. The adjusted
# approval is an estimate in rounds and has none.
_POLLS = (f"""parsed AS (
  SELECT poll_id, term, nullif(trim(lower(pollster), ' '), '') AS pollster, sample_size, approving,
         {sql.parse_date("trim(CASE WHEN start_date = '12/1/2/021' THEN '12/1/2021' ELSE start_date END)")} AS s,
         {sql.parse_date('trim(end_date)')} AS e
  FROM pollster_polls)""", "valid AS (SELECT * FROM parsed WHERE approving IS NOT NULL AND e >= s)")
POLL_HOUSE_EFFECTS_SQL = sql.with_ctes(*_POLLS, """readings AS (
  SELECT poll_id, term, pollster, approving, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS date
  FROM valid)""", "daily AS (SELECT term, date, avg(approving) AS mean FROM readings GROUP BY ALL)",
    """SELECT pollster, count(DISTINCT poll_id) AS polls, count(*) AS readings, round(avg(approving - mean), 6) AS house_effect
FROM readings JOIN daily USING (term, date) WHERE pollster IS NOT NULL GROUP BY pollster""")
POLL_AVERAGE_TREND_SQL = sql.with_ctes(*_POLLS, """current AS (
  SELECT *, e + CAST(unnest(range(0, 30)) AS INTEGER) AS date FROM valid WHERE sample_size > 0 AND pollster IS NOT NULL)""",
    """latest AS (
  SELECT * FROM current
  QUALIFY row_number() OVER (PARTITION BY term, date, pollster ORDER BY e DESC, poll_id DESC) = 1)""",
    """SELECT term, date, count(*) AS pollsters, CAST(sum(sample_size) AS BIGINT) AS people,
  sum(approving * sample_size) / sum(sample_size) AS approving
FROM latest GROUP BY term, date""")
