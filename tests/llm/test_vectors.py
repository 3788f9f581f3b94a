"""Hard negatives and whitening against plain computations.  All vectors are made up."""

import random

import numpy as np
import pytest

from feedlens.llm import hard_negatives, jobs, whitening

SCHEMA = "vec_id bigint, label int, vector array<bigint>, score string"


def _plain_negatives(rows, anchors):
    rows = [r for r in rows if r[0] is not None and r[1] is not None and r[2] is not None and None not in r[2]]
    product = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = []
    for key, label, vector, _ in (r for r in rows if r[0] in anchors):
        others = sorted((-product(vector, r[2]), r[0], r[1]) for r in rows if r[0] != key)
        for best, positive, _ in [o for o in others if o[2] == label][:5]:
            fit = [o for o in others if o[2] != label and 30 * -best <= 100 * -o[0] <= 90 * -best][:10]
            found += [(key, positive, i + 1, o[1], -best, -o[0]) for i, o in enumerate(fit)]
    return found


@pytest.mark.parametrize("spread, most", [(3, 400), (40, 400), (1 << 26, 60)])
def test_hard_negatives_equal_plain_search(spark, monkeypatch, spread, most):
    monkeypatch.setattr(hard_negatives, "QUERY_BLOCK", 7)
    draw = random.Random(spread)
    rows = [(i, draw.randrange(3), [draw.randint(-spread, spread) for _ in range(5)], "x") for i in range(most)]
    rows += [(1000, None, [1] * 5, "x"), (1001, 1, None, "x"), (1002, 1, [1, None, 1, 1, 1], "x"), (None, 1, [1] * 5, "x"),
             (1003, 1, [0] * 5, "x"), (1004, 1, [spread], "x"), rows[8], (1005, 9, [spread] * 5, "x"), (1006, 2, [], "x")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    anchors = {*range(0, most, 20), 1000, 1001, 1003, 1005}
    got = hard_negatives.hard_negatives(table.where(table.vec_id.isin(list(anchors))), table)
    assert sorted(map(tuple, got.collect())) == sorted(_plain_negatives(rows, anchors))


def test_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.hard_negatives(none, none).count() == 0
    assert jobs.whitened_components(none).count() == 0
    some = spark.createDataFrame([(1, 1, [], "x"), (2, 1, None, "x")], SCHEMA)
    assert jobs.whitened_components(some).count() == 0


@pytest.mark.parametrize("shift, scale", [(0, 5), (10 ** 9, 5), (-(10 ** 12), 10 ** 8)])
def test_whitening(spark, shift, scale):
    draw = random.Random(scale)
    vectors = [[draw.randint(-scale, scale) * (i + 1) // 2 for i in range(6)] for _ in range(300)]
    vectors = [[v[0] + v[1], *v[1:]] for v in vectors]
    rows = [(i, 0, [x + shift for x in v], "x") for i, v in enumerate([*vectors, *vectors[:100], *[vectors[0]] * 50])]
    odd = [(900, 0, None, "x"), (901, 0, [1, None, 1, 1, 1, 1], "x")]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    model = whitening.fit_whitening(table, components=4)
    fit = {tuple(v) for v in vectors}
    centred = np.array(sorted(fit), float) - np.mean(sorted(fit), axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(fit))
    assert model.n == len(fit) and model.identity_error < 1e-9
    assert np.allclose(model.explained, variances[::-1][:4] / variances.sum(), rtol=1e-9)
    got = {r["vec_id"]: r["whitened"] for r in whitening.whiten(table, model).collect()}
    assert got[900] is None and got[901] is None and len(got) == len(rows) + 2
    n, sums = len(fit), [sum(v[i] for v in fit) for i in range(6)]
    for i, vector in enumerate(vectors):
        assert got[i]["deviation"] == sum((n * x - s) ** 2 for x, s in zip(vector, sums))
        want = (np.array(vector) - np.array(sums) / n) @ directions[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
        assert np.allclose(np.abs(got[i]["components"]), np.abs(want), atol=1e-6)


def test_whitening_leaves_out_directions_without_variance(spark):
    rows = [(i, 0, [i, 2 * i, 7], "x") for i in range(10)] + [(20, 0, [3], "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    model = whitening.fit_whitening(table.where("vec_id < 20"))
    assert len(model.variances) == 1 and model.explained[0] == pytest.approx(1) and model.identity_error < 1e-12
    one = whitening.fit_whitening(table.where("vec_id = 20"))
    assert one.n == 1 and [len(r["whitened"]["components"]) for r in whitening.whiten(table.where("vec_id = 20"), one).collect()] == [0]
