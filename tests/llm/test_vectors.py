"""Whitened vectors against numpy, and the join for uneven keys."""

from __future__ import annotations

import numpy as np
import pytest
from feedpulse.llm.tables import join_uneven
from feedpulse.llm.whitening import identity_error, whiten_vectors

SCHEMA = "id int, vector array<float>, steps string, rows int"


def expected(vectors: list[list[float]], by_count: bool) -> dict[tuple, np.ndarray]:
    """Squared whitened coordinates (their sign is free) of each distinct vector of steps."""
    steps = np.floor(np.array(vectors, float) * 256)
    if not by_count:
        steps = np.unique(steps, axis=0)
    variances, axes = np.linalg.eigh(np.cov(steps.T, bias=True))
    white = (steps - steps.mean(axis=0)) @ axes[:, ::-1][:, :3] / np.sqrt(variances[::-1][:3])
    return dict(zip(map(tuple, steps.astype(int).tolist()), white**2))


@pytest.mark.parametrize("by_count", [False, True])
def test_vectors_equal_those_of_numpy(spark, by_count):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(60, 5)) * [4, 3, 2, 1, 0.5] + [1e6, 0, 0, -7, 0]).astype("f4").tolist()
    vectors += [vectors[0]] * 30 + vectors[:10]
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [0.0, float("inf"), 0.0, 0.0, 0.0]]
    rows = [(at % 50, vector, "own", at) for at, vector in enumerate(vectors + odd)]
    found, white, fit = whiten_vectors(spark.createDataFrame(rows, SCHEMA), "vector", "id", 3, by_count=by_count)
    assert found.columns == ["id", "rows", "whitened", "deviation"]
    result = {row["rows"]: row for row in found.collect()}
    assert sorted(result) == list(range(len(vectors)))
    wanted = expected(vectors, by_count)
    steps = np.floor(np.array(vectors) * 256).astype(int)
    fitted = steps if by_count else np.unique(steps, axis=0)
    apart = len(fitted) * steps.astype(object) - fitted.astype(object).sum(axis=0)
    for at, row in result.items():
        assert np.allclose(np.square(row.whitened), wanted[tuple(steps[at])], atol=1e-6)
        assert row.deviation == (apart[at] ** 2).sum()
    assert fit.weight == len(fitted)
    assert identity_error(white, 3) < 1e-9


def test_components_without_variance_have_no_value(spark):
    rows = [(1, [0.0, 1.0], "", 0), (2, [1.0, 2.0], "", 0), (2, [1.0, 2.0], "", 0)]
    found, white, fit = whiten_vectors(spark.createDataFrame(rows, SCHEMA), "vector", "id")
    assert sorted((abs(round(row.whitened[0], 9)), row.whitened[1]) for row in found.collect()) == [(1, None)] * 3
    assert identity_error(white, int((fit.variances > 0).sum())) < 1e-9


def test_deviations_beyond_64_bits_are_null(spark):
    rows = [(1, [-3e7], "", 0), (2, [3e7], "", 0), (3, [0.0], "", 0)]
    found, _, _ = whiten_vectors(spark.createDataFrame(rows, SCHEMA), "vector", "id")
    assert {row.id: row.deviation for row in found.collect()} == {1: None, 2: None, 3: 0}


def test_empty_tables_and_unequal_lengths(spark):
    found, white, fit = whiten_vectors(spark.createDataFrame([], SCHEMA), "vector", "id")
    assert (found.count(), fit, identity_error(white, 0)) == (0, None, 0.0)
    with pytest.raises(ValueError, match="between 1 and 2"):
        whiten_vectors(spark.createDataFrame([(1, [1.0], "", 0), (2, [1.0, 2.0], "", 0)], SCHEMA), "vector", "id")


def test_uneven_keys_join_like_others(spark):
    rows = spark.createDataFrame([(at, "often" if at % 3 else f"k{at}") for at in range(300)] + [(1, None)], "id int, key string")
    table = rows.where("key <> 'k3'").groupBy("key").count()
    flagged = table.selectExpr("key", "count AS n", "count > 10 AS heavy")
    found = join_uneven(rows, flagged, "key", "heavy", "id")
    wanted = rows.join(table.withColumnRenamed("count", "n"), "key")
    assert sorted(found.select("id", "key", "n").collect()) == sorted(wanted.select("id", "key", "n").collect())
