"""Iterative and approximate queries against brute-force or exact versions."""

from __future__ import annotations

import os

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from feedpulse.operators.graph import min_label_components, pagerank
from feedpulse.plans import analytics, classifier, graph, sketches, trends


def brute_pagerank(edges, d=0.85):
    nodes = sorted({s for s, _, _ in edges} | {t for _, t, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, t, x in edges:
        w[idx[s], idx[t]] += x
    out = w.sum(1)
    r = np.full(n, 1.0 / n)
    for _ in range(5000):
        spread = (w[out > 0] / out[out > 0, None]).T @ r[out > 0]
        nr = (1 - d) / n + d * (r[out == 0].sum() / n + spread)
        if np.abs(nr - r).sum() < 1e-15:
            return dict(zip(nodes, nr))
        r = nr
    return dict(zip(nodes, r))


def test_pagerank_matches_power_iteration(spark):
    # a small made-up graph: a cycle, a hub, repeated edges and a dangling node
    edges = [("a", "b", 1.0), ("b", "c", 1.0), ("c", "a", 1.0), ("d", "a", 2.0), ("d", "a", 1.0),
             ("e", "d", 1.0), ("a", "z", 1.0)]
    df = spark.createDataFrame(edges, "src string, dst string, weight double")
    got = {r.node: r.rank for r in pagerank(df).collect()}
    want = brute_pagerank(edges)
    assert got.keys() == want.keys()
    assert max(abs(got[k] - want[k]) for k in want) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_reply_rank_on_feed(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    edges = [(r.src, r.dst, r.weight) for r in graph.reply_edges(spark, root).collect()]
    got = {r.author: r.rank for r in graph.author_reply_rank(spark, root).collect()}
    want = brute_pagerank(edges)
    assert got.keys() == want.keys()
    assert max(abs(got[k] - want[k]) for k in want) < 1e-9


def test_components_of_memberships(spark):
    rows = [("a", 1), ("b", 1), ("b", 2), ("c", 2), ("d", 3), ("e", 4), ("e", 4)]
    df = spark.createDataFrame(rows, "item string, group int")
    got = {r.item: r.label for r in min_label_components(df).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "e"}


def test_rising_words(spark):
    # made-up counts: 'x' jumps in window 7; 'y' stays flat; 'z' appears once, too rarely
    rows = [(i, "y", 10) for i in range(8)] + [(i, "x", 1) for i in range(7)] + [(7, "x", 30), (7, "z", 4)]
    counts = spark.createDataFrame(rows, "window_index long, word string, count long")
    got = [(r.window_index, r.word) for r in trends.rising(counts, 6, 10, 3.0).where("window_index >= 6").collect()]
    assert got == [(7, "x")]


def test_approx_distinct_authors_within_bound(spark, small):
    approx = sketches.approx_distinct_authors(spark, small)
    exact = analytics.distinct_active_users(spark, small).withColumnRenamed("messages", "exact_messages")
    j = approx.join(exact, ["window_start", "window_end"], "full").collect()
    assert j and all(r.users is not None and r.approx_users is not None for r in j)
    assert all(abs(r.approx_users - r.users) <= 0.05 * r.users for r in j)
    assert all(r.messages == r.exact_messages for r in j)


def test_heavy_hitters_bounds(spark, small):
    hits = {(r.window_start, r.username): r.approx_count for r in sketches.approx_author_heavy_hitters(spark, small).collect()}
    feed = analytics._both(spark, small, ["author"]).where(F.col("author").isNotNull())
    exact = feed.groupBy(
        F.timestamp_micros(F.unix_micros("ts") - F.pmod(F.unix_micros("ts"), F.lit(1_800_000_000))).alias("w"),
        "author",
    ).count().collect()
    totals = {}
    for r in exact:
        totals[r.w] = totals.get(r.w, 0) + r["count"]
    for r in exact:
        n, c = totals[r.w], r["count"]
        if c >= 0.005 * n:
            assert abs(hits[(r.w, r.author)] - c) <= 0.0005 * n
        if c < (0.005 - 0.0005) * n:
            assert (r.w, r.author) not in hits


def test_adult_classifier_auc(spark, small):
    scored = classifier.nsfw_text_classifier(spark, small)
    labels = classifier.labelled_messages(spark, small).select("topic", "partition", "offset", "label")
    j = scored.join(labels, ["topic", "partition", "offset"])
    assert j.where((F.col("p_over_18") < 0) | (F.col("p_over_18") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_over_18", labelCol="label").evaluate(j)
    assert auc >= 0.85


def brute_sessions(events, gap):
    out = []
    by_key = {}
    for k, t in events:
        by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        ts.sort()
        start = last = ts[0]
        n = 1
        for t in ts[1:]:
            if t - last >= gap:
                out.append((k, start, last + gap, n))
                start, n = t, 0
            last = t
            n += 1
        out.append((k, start, last + gap, n))
    return sorted(out)


def test_sessions_across_bucket_edges_match_brute_force(spark):
    import random

    from feedpulse.operators.sessions import sessions

    rng = random.Random(7)
    gap = 600_000_000
    events = []
    for key in ("bot", "a", "b"):
        t = 1_777_730_400_000_000
        for _ in range(300 if key == "bot" else 40):
            t += rng.choice([1_000_000, 59_000_000, 599_999_999, 600_000_000, 900_000_000, 0])
            events.append((key, t))
    df = spark.createDataFrame(events, "k string, us long").select("k", F.timestamp_micros("us").alias("ts"))
    out = sessions(df, ["k"], "ts", gap, bucket_us=90_000_000).select(
        "k", F.unix_micros("session_start"), F.unix_micros("session_end"), "items"
    )
    assert sorted(tuple(r) for r in out.collect()) == brute_sessions(events, gap)


def test_saved_model_scores_a_stream(spark, small, scratch_dir):
    labelled = classifier.labelled_messages(spark, small)
    model = classifier.fit_adult_model(labelled)
    path = os.path.join(scratch_dir, "model")
    classifier.save_model(model, path)
    feed_dir = os.path.join(scratch_dir, "feed")
    from feedpulse.plans.ingest import ingest_comment_feed

    ingest_comment_feed(spark, small).write.parquet(feed_dir)
    stream = spark.readStream.schema(spark.read.parquet(feed_dir).schema).parquet(feed_dir)
    scored = classifier.score(classifier.load_model(path), classifier.feed_words(stream, "comments"))
    q = scored.writeStream.format("memory").queryName("adult_scores").trigger(availableNow=True).start()
    q.awaitTermination()
    assert spark.table("adult_scores").count() == spark.read.parquet(feed_dir).count()


def test_arrival_lag_quantiles_rank_bound(spark, small):
    from feedpulse.plans import log_health

    lags = log_health._lags(spark, small).where(F.col("lag").isNotNull()).collect()
    groups = {}
    for r in lags:
        groups.setdefault((r.topic, r.hour_start), []).append(r.lag)
    got = log_health.arrival_lag_quantiles(spark, small).collect()
    assert {(r.topic, r.hour_start) for r in got} == set(groups)
    for r in got:
        values = sorted(groups[(r.topic, r.hour_start)])
        n = len(values)
        assert r.messages == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-9]
            assert ranks, "a percentile must be one of the lags"
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_sliding_distinct_counts_across_blocks(spark):
    import random

    from feedpulse.operators.coverage import sliding_distinct_counts

    rng = random.Random(11)
    slide, k = 10_000_000, 6
    rows = []
    for i in range(400):
        t = rng.randrange(0, 3_000) * 1_000_000 + rng.choice([0, 999_999])
        key = rng.choice(["a", "b", "c", None, "bot", "bot", "bot"])
        rows.append((key, t, i))
        if rng.random() < 0.1:
            rows.append((key, t, i))  # a copy of the message
    rows.append(("late", 9_000_000_000, 10_000))  # far after the rest
    df = spark.createDataFrame(rows, "k string, us long, id long").select(
        "k", F.timestamp_micros("us").alias("ts"), "id"
    )
    got = {
        (r.window_start, r["keys"], r["rows"])
        for r in sliding_distinct_counts(df, "k", "ts", k * slide, slide, ["id"], block=7)
        .select(F.unix_micros("window_start").alias("window_start"), "keys", "rows")
        .collect()
    }
    want = {}
    for key, t, i in set(rows):
        p = t // slide
        for s in range(p - k + 1, p + 1):
            keys, ids = want.setdefault(s * slide, (set(), set()))
            ids.add(i)
            if key is not None:
                keys.add(key)
    assert got == {(s, len(keys), len(ids)) for s, (keys, ids) in want.items()}
