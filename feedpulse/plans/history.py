"""Weeks of archived comments: retention of authors, busy hours, moderation, and a forecast.

All read the archive of the comment topic. Weeks and hours are those of the log's time in UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.operators.decode import first_messages, valid_messages
from feedpulse.plans import reference_sql as R
from feedpulse.schemas import COMMENTS
from feedpulse.sources.tables import COMMENT_ARCHIVE, read_log, table_path

WEEK_S = 7 * 86_400
#: The first Monday after 1970 began, in seconds.
FIRST_MONDAY_S = 4 * 86_400
HIDDEN_BODIES = ("[deleted]", "[removed]")
#: How much a community's own rhythm has to stand against the common one, in comments.
COMMON_WEIGHT = 10


def archived_comments(spark: SparkSession, root: str, fields: list[str]) -> DataFrame:
    """Valid comments of the archive, each message once."""
    return valid_messages(read_log(spark, table_path(root, COMMENT_ARCHIVE)), COMMENTS, fields)


def sent() -> Column:
    """Sorts the messages of one comment by when they were sent."""
    return F.struct("ts", "partition", "offset")


def author_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the authors who first commented in a week, how many comment in each later week.

    A comment that was sent again counts once, by its first message.
    """
    comments = archived_comments(spark, root, ["permalink", "author"])
    first = first_messages(comments, ["author"])
    week = F.floor((F.unix_seconds("ts") - FIRST_MONDAY_S) / WEEK_S)
    authors = first.where("author IS NOT NULL").groupBy("author").agg(F.collect_set(week).alias("weeks"))
    pairs = authors.select(F.array_min("weeks").alias("cohort"), F.explode("weeks").alias("week"))
    active = pairs.groupBy("cohort", "week").agg(F.count("*").alias("active"))  # at most weeks * weeks rows
    last = F.max("week").over(Window.partitionBy())
    sizes = active.withColumn("last", last).where("week = cohort").withColumnRenamed("active", "authors")
    grid = sizes.select("cohort", "authors", F.explode(F.sequence("cohort", "last")).alias("week"))
    count = F.coalesce("active", F.lit(0))
    return grid.join(active, ["cohort", "week"], "left").select(
        F.date_add(F.lit("1970-01-05").cast("date"), (F.col("cohort") * 7).cast("int")).alias("cohort_week"),
        (F.col("week") - F.col("cohort")).cast("int").alias("weeks_later"),
        "authors",
        count.alias("active"),
        (count / F.col("authors")).alias("retention"),
    )


def subreddit_hourly_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Each community's hour of the day with the most comments; of equal ones the earliest."""
    hour = F.pmod(F.floor(F.unix_seconds("ts") / 3600), F.lit(24)).cast("int").alias("hour")
    subreddit = F.col("subreddit_name_prefixed").alias("subreddit")
    counts = archived_comments(spark, root, ["subreddit_name_prefixed"]).groupBy(subreddit, hour).agg(F.count("*").alias("n"))
    peak = F.max(F.struct("n", (-F.col("hour")).alias("before"))).alias("peak")
    return counts.groupBy("subreddit").agg(peak).select(
        "subreddit", (-F.col("peak.before")).alias("peak_hour"), F.col("peak.n").alias("comments")
    )


def removal_delay(spark: SparkSession, root: str) -> DataFrame:
    """How long comments stay visible before moderators remove them, by community.

    A comment was taken down if its first version shows and the first hidden one is a removal.
    """
    comments = archived_comments(spark, root, ["permalink", "subreddit_name_prefixed", "body"]).where("permalink IS NOT NULL")
    hidden = F.col("body").isin(*HIDDEN_BODIES)
    versions = comments.groupBy("permalink").agg(
        F.min_by(F.struct("ts", "subreddit_name_prefixed", hidden.alias("hidden")), sent()).alias("first"),
        F.min_by(F.struct("ts", "body"), F.when(hidden, sent())).alias("gone"),
        F.max_by(hidden, sent()).alias("still_hidden"),
    )
    taken = versions.where("NOT first.hidden AND gone.body = '[removed]'")
    seconds = (F.unix_micros("gone.ts") - F.unix_micros("first.ts")) / 1_000_000
    return taken.groupBy(F.col("first.subreddit_name_prefixed").alias("subreddit")).agg(
        F.count("*").alias("removed"),
        F.count_if(~F.col("still_hidden")).alias("restored"),
        F.median(seconds).alias("median_seconds"),
    )


def comment_load_forecast(
    spark: SparkSession, root: str, cutoff: dt.datetime = dt.datetime(2026, 4, 20, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """Expected comments of each community in each hour of the week after ``cutoff``.

    A community's level is spread over hours of the day and days of the week by its own rhythm,
    drawn towards the rhythm of all communities the fewer comments it has. Single hours far
    above what is usual at that time of day, such as raids, count as a usual hour.
    """
    end = int(cutoff.timestamp())
    comments = archived_comments(spark, root, ["subreddit_name_prefixed"]).select(
        F.col("subreddit_name_prefixed").alias("subreddit"), F.floor((F.unix_seconds("ts") - end) / 3600).alias("at")
    )
    hours = comments.where("at < 0 AND subreddit IS NOT NULL").groupBy("subreddit", "at").agg(F.count("*").alias("n"))
    first = hours.agg(F.min("at")).first()[0] or -1
    days = -(first // 24)
    hour, day = F.pmod("at", F.lit(24)), F.pmod(F.floor(F.col("at") / 24), F.lit(7))
    usual = F.sum("n").over(Window.partitionBy("subreddit", hour)) / days
    limit = F.greatest(usual + 4 * F.sqrt(usual + 0.2), F.lit(3))
    calm = hours.select("subreddit", hour.alias("hour"), day.alias("day"), F.when(F.col("n") > limit, usual).otherwise(F.col("n")).alias("n"))

    def spread(part: str, count: int) -> Column:
        return F.array(*[F.sum(F.when(F.col(part) == k, F.col("n")).otherwise(0)) for k in range(count)])

    rhythm = [F.sum("n").alias("n"), spread("hour", 24).alias("hours"), spread("day", 7).alias("days")]
    common = calm.agg(*rhythm).first()

    def share(part: str, position: Column) -> Column:
        """Share of a community's comments in one hour of the day or day of the week."""
        usual_share = F.get(F.lit([x / common.n for x in common[part]] if common.n else []).cast("array<double>"), position)
        return (F.get(part, position) + COMMON_WEIGHT * usual_share) / (F.col("n") + COMMON_WEIGHT)

    ahead = calm.groupBy("subreddit").agg(*rhythm).withColumn("at", F.explode(F.sequence(F.lit(0), F.lit(167))))
    weekly = F.col("n") / days * 7
    return ahead.select(
        "subreddit",
        F.timestamp_seconds(F.lit(end) + F.col("at") * 3600).alias("hour_start"),
        (weekly * share("hours", F.col("at") % 24) * share("days", F.floor(F.col("at") / 24).cast("int"))).alias("expected_comments"),
    )


# --- DuckDB reference SQL -------------------------------------------------------

_VALID = R.valid_cte(COMMENTS, "comment_archive")

AUTHOR_RETENTION_SQL = f"""WITH {_VALID},
firsts AS (
  SELECT author, date_trunc('week', ts)::DATE AS week FROM valid_comments
  QUALIFY permalink IS NULL OR row_number() OVER (PARTITION BY permalink ORDER BY ts, "partition", "offset") = 1
),
active AS (SELECT DISTINCT author, week FROM firsts WHERE author IS NOT NULL),
cohorts AS (SELECT author, min(week) AS cohort FROM active GROUP BY author),
sizes AS (SELECT cohort, count(*) AS authors FROM cohorts GROUP BY cohort),
weeks AS (SELECT unnest(generate_series((SELECT min(week) FROM active), (SELECT max(week) FROM active), INTERVAL 7 DAY))::DATE AS week)
SELECT cohort AS cohort_week, ((week - cohort) // 7)::INT AS weeks_later, authors, n AS active, n / authors AS retention
FROM (
  SELECT s.cohort, w.week, s.authors,
         (SELECT count(*) FROM active a JOIN cohorts c USING (author) WHERE c.cohort = s.cohort AND a.week = w.week) AS n
  FROM sizes s JOIN weeks w ON w.week >= s.cohort
)"""

SUBREDDIT_HOURLY_PEAKS_SQL = f"""WITH {_VALID},
counts AS (SELECT subreddit_name_prefixed AS subreddit, hour(ts)::INT AS peak_hour, count(*) AS comments FROM valid_comments GROUP BY ALL)
SELECT * FROM counts QUALIFY row_number() OVER (PARTITION BY subreddit ORDER BY comments DESC, peak_hour) = 1"""

REMOVAL_DELAY_SQL = f"""WITH {_VALID},
versions AS (
  SELECT *, body IN ('[deleted]', '[removed]') AS hidden,
         row_number() OVER (PARTITION BY permalink ORDER BY ts, "partition", "offset") AS nth,
         row_number() OVER (PARTITION BY permalink ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS from_end
  FROM valid_comments WHERE permalink IS NOT NULL
),
gone AS (
  SELECT permalink, ts, body FROM versions WHERE hidden
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY nth) = 1
)
SELECT f.subreddit_name_prefixed AS subreddit, count(*) AS removed, count(*) FILTER (WHERE NOT l.hidden) AS restored,
       median((epoch_us(g.ts) - epoch_us(f.ts)) / 1000000) AS median_seconds
FROM versions f JOIN gone g USING (permalink) JOIN versions l USING (permalink)
WHERE f.nth = 1 AND l.from_end = 1 AND NOT f.hidden AND g.body = '[removed]'
GROUP BY ALL"""
