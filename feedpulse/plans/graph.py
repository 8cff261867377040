"""Graphs of the feed: influence in the reply graph, clusters of communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.operators.decode import activity, valid_messages
from feedpulse.operators.graph import min_label_components, pagerank
from feedpulse.schemas import COMMENTS, POSTS
from feedpulse.sources.tables import read_topic_log


def reply_edges(spark: SparkSession, root: str) -> DataFrame:
    """``src, dst, weight``: one unit per valid comment from its author to the post's author."""
    comments = valid_messages(read_topic_log(spark, root, COMMENTS), COMMENTS, ["author", "link_author"])
    return comments.where(
        F.col("author").isNotNull() & F.col("link_author").isNotNull() & (F.col("author") != F.col("link_author"))
    ).select(F.col("author").alias("src"), F.col("link_author").alias("dst"), F.lit(1.0).alias("weight"))


def author_reply_rank(spark: SparkSession, root: str, damping: float = 0.85) -> DataFrame:
    """PageRank of authors in the reply graph (comment author -> post author)."""
    ranks = pagerank(reply_edges(spark, root), damping=damping)
    return ranks.select(F.col("node").alias("author"), "rank")


# MinHash signature length and LSH banding: 24 hashes in 12 bands of 2 rows put
# two communities in one bucket with probability 1 - (1 - J^2)^12 for commenter
# sets of Jaccard similarity J (about 0.5 at J = 0.24, 0.95 at J = 0.5).
MINHASH_HASHES = 24
LSH_ROWS = 2


def community_clusters(
    spark: SparkSession,
    root: str,
    hashes: int = MINHASH_HASHES,
    rows_per_band: int = LSH_ROWS,
    min_commenters: int = 2,
) -> DataFrame:
    """Clusters of communities whose commenter sets overlap strongly.

    Each community's commenter set (distinct authors of valid comments and
    posts) is summarised by a MinHash signature, computed as ``hashes`` minima
    in one aggregation. Bands of the signature are bucket keys; communities
    sharing a bucket are likely similar (locality-sensitive hashing), and the
    clusters are the connected components of "shares a bucket", found by label
    propagation over community-bucket memberships.

    Returns ``subreddit, cluster, cluster_size, commenters``; ``cluster`` is the
    smallest community name in the cluster. Communities with fewer than
    ``min_commenters`` distinct commenters stay alone.
    """
    feed = activity(
        read_topic_log(spark, root, COMMENTS), read_topic_log(spark, root, POSTS), ["author", "subreddit_name_prefixed"]
    )
    pairs = (
        feed.where(F.col("author").isNotNull() & F.col("subreddit_name_prefixed").isNotNull())
        .select(F.col("subreddit_name_prefixed").alias("subreddit"), "author")
        .distinct()
    )
    sig = pairs.groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("commenters"),
        *[F.min(F.xxhash64(F.lit(i), "author")).alias(f"_h{i}") for i in range(hashes)],
    )
    bands = hashes // rows_per_band
    bucket_keys = F.array(
        *[
            F.xxhash64(F.lit(b), *[F.col(f"_h{b * rows_per_band + r}") for r in range(rows_per_band)])
            for b in range(bands)
        ]
    )
    eligible = sig.where(F.col("commenters") >= min_commenters)
    members = eligible.select(F.col("subreddit").alias("item"), F.explode(bucket_keys).alias("group"))
    # every community is also its own group, so singletons keep a label
    members = members.unionByName(sig.select(F.col("subreddit").alias("item"), F.xxhash64(F.lit(-1), "subreddit").alias("group")))
    labels = min_label_components(members)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        labels.join(sizes, "label")
        .join(sig.select("subreddit", "commenters"), labels["item"] == sig["subreddit"])
        .select("subreddit", F.col("label").alias("cluster"), "cluster_size", "commenters")
    )
