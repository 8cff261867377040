"""Accounts that act together: pairs that repeatedly comment on the same posts at the same time.

Two accounts meet at a post if comments of theirs lie within five minutes of each other. Each
account's comments on a post are first reduced to the first and last one of every five
minutes; only accounts that have commented on two posts can meet at two.

One live thread may hold a large part of all comments. Whoever meets at two posts meets at one
besides the busiest, so the busiest post makes no pairs of its own: there, only pairs known
from other posts are looked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.operators.decode import first_messages, unsent, valid_messages
from feedpulse.plans import reference_sql as R
from feedpulse.schemas import COMMENTS
from feedpulse.sources.tables import read_topic_log

APART_US = 300_000_000


def _near(spans: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Spans as the earlier and as the later part of a meeting, which share post and ``part``."""
    earlier = spans.select("post", "part", F.col("author").alias(name), F.col("last").alias("from"))
    parts = F.explode(F.array(F.col("part"), F.col("part") - 1))
    later = spans.select("post", parts.alias("part"), F.col("author").alias("other"), F.col("first").alias("to"))
    return earlier, later


def coordinated_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of authors that meet at two posts or more, and how many posts each has commented on."""
    log = read_topic_log(spark, root, COMMENTS)
    comments = valid_messages(log, COMMENTS, ["permalink", "author", "link_permalink"])
    rows = first_messages(comments, ["author", "link_permalink"]).where("author IS NOT NULL AND link_permalink IS NOT NULL")
    time = F.unix_micros("ts")
    spans = rows.groupBy("author", F.col("link_permalink").alias("post"), F.floor(time / APART_US).alias("part")).agg(
        F.min(time).alias("first"), F.max(time).alias("last")
    )
    posts = spans.select("author", "post").distinct().groupBy("author").agg(F.count("*").alias("posts")).where("posts > 1")
    spans = spans.join(unsent(posts), "author").drop("posts").checkpoint()
    posts = posts.checkpoint()
    busiest = spans.groupBy("post").count().orderBy(F.desc("count"), "post").first()
    busy = F.col("post") == F.lit(busiest.post if busiest else None)

    earlier, later = _near(spans.where(~busy), "author")
    close = (F.col("to") - F.col("from") <= APART_US) & (F.col("author") != F.col("other"))
    pair = [F.least("author", "other").alias("author_a"), F.greatest("author", "other").alias("author_b")]
    met = earlier.join(unsent(later), ["post", "part"]).where(close).select(*pair, "post").distinct().checkpoint()

    known = met.select("author_a", "author_b").distinct()
    both_ways = known.toDF("author", "other").union(known.select("author_b", "author_a"))
    earlier, later = _near(spans.where(busy), "author")
    there = both_ways.join(unsent(earlier), "author").join(unsent(later), ["other", "post", "part"]).where(close).select(*pair, "post").distinct()
    shared = met.union(there).groupBy("author_a", "author_b").agg(F.count("*").alias("shared_posts")).where("shared_posts > 1")
    return (
        shared.join(unsent(posts.toDF("author_a", "posts_a")), "author_a")
        .join(unsent(posts.toDF("author_b", "posts_b")), "author_b")
        .select("author_a", "author_b", "shared_posts", "posts_a", "posts_b")
    )


COORDINATED_ACCOUNTS_SQL = f"""WITH {R.VALID_COMMENTS},
firsts AS (
  SELECT author, link_permalink AS post, ts FROM valid_comments
  QUALIFY permalink IS NULL OR row_number() OVER (PARTITION BY permalink ORDER BY ts, "partition", "offset") = 1
),
c AS (SELECT * FROM firsts WHERE author IS NOT NULL AND post IS NOT NULL),
posts AS (SELECT author, count(DISTINCT post) AS n FROM c GROUP BY author)
SELECT a.author AS author_a, b.author AS author_b, count(DISTINCT a.post) AS shared_posts,
       any_value(p.n) AS posts_a, any_value(q.n) AS posts_b
FROM c a JOIN c b ON a.post = b.post AND a.author < b.author AND abs(epoch_us(a.ts) - epoch_us(b.ts)) <= {APART_US}
JOIN posts p ON p.author = a.author JOIN posts q ON q.author = b.author
GROUP BY a.author, b.author HAVING count(DISTINCT a.post) > 1"""
