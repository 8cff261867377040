"""Predicting the adult flag of a message from its text.

A Spark ML pipeline: tokens as the word metrics split them, hashed term
frequencies with inverse document frequency, and logistic regression with
balanced class weights (adult items are a small minority). It is fitted on the
messages that arrived before a cut-off and scores every labelled message from
then on. The fitted pipeline is a ``PipelineModel``: save it with ``.save``
and apply it to the decoded feed stream with ``transform``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.text import tokens
from feedpulse.operators.decode import activity
from feedpulse.schemas import COMMENTS, POSTS
from feedpulse.sources.tables import read_topic_log

CUTOFF = dt.datetime(2026, 5, 2, 15, 30, tzinfo=dt.timezone.utc)
HASH_FEATURES = 1 << 18


def labelled_messages(spark: SparkSession, root: str) -> DataFrame:
    """Valid messages whose ``over_18`` is a JSON boolean, with their text and a word array."""
    feed = activity(
        read_topic_log(spark, root, COMMENTS), read_topic_log(spark, root, POSTS), ["over_18"], with_text=True
    )
    return feed.where(F.col("over_18").isNotNull()).select(
        "topic",
        "partition",
        "offset",
        "ts",
        F.col("over_18").cast("double").alias("label"),
        # never null: Catalyst may evaluate the model on rows that a later
        # filter drops, when it pushes a predicate on the score down
        F.coalesce(tokens("text"), F.array().cast("array<string>")).alias("words"),
    )


def with_class_weights(train: DataFrame) -> DataFrame:
    """Weight each class inversely to its share, so the minority class counts equally."""
    shares = train.agg(F.avg("label").alias("p")).collect()[0]["p"] or 0.5
    p = min(max(shares, 1e-6), 1 - 1e-6)
    return train.withColumn(
        "weight", F.when(F.col("label") == 1.0, F.lit(0.5 / p)).otherwise(F.lit(0.5 / (1 - p)))
    )


def text_pipeline(reg: float = 0.01) -> Pipeline:
    return Pipeline(
        stages=[
            HashingTF(inputCol="words", outputCol="tf", numFeatures=HASH_FEATURES),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            LogisticRegression(
                featuresCol="features", labelCol="label", weightCol="weight", regParam=reg, maxIter=50
            ),
        ]
    )


def fit_adult_model(train: DataFrame) -> PipelineModel:
    """Fit on labelled messages (``label``, ``words``)."""
    return text_pipeline().fit(with_class_weights(train))


def score(model: PipelineModel, messages: DataFrame) -> DataFrame:
    """``topic, partition, offset, p_over_18`` for messages with a ``words`` column."""
    scored = model.transform(messages)
    return scored.select(
        "topic", "partition", "offset", vector_to_array("probability")[1].alias("p_over_18")
    )


def nsfw_text_classifier(spark: SparkSession, root: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Adult-flag probability of every labelled message at or after ``cutoff``,
    from a model fitted on the messages before it."""
    # decoded and tokenized once: fitting and scoring make several passes, and a
    # checkpoint in the shared folder also cuts the lineage back to the logs
    labelled = labelled_messages(spark, root).checkpoint()
    at = F.lit(cutoff).cast("timestamp")
    model = fit_adult_model(labelled.where(F.col("ts") < at))
    return score(model, labelled.where(F.col("ts") >= at))


def feed_words(feed: DataFrame, topic: str) -> DataFrame:
    """Add the ``words`` the model reads to decoded messages of one topic (batch or stream)."""
    text = F.col("body") if topic == COMMENTS else F.concat_ws(" ", "title", "selftext")
    return feed.withColumn("topic", F.lit(topic)).withColumn(
        "words", F.coalesce(tokens(text), F.array().cast("array<string>"))
    )


def save_model(model: PipelineModel, path: str) -> None:
    """Keep a fitted model (a folder readable by :func:`load_model`)."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
