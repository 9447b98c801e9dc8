"""Hard negatives against scores of all pairs. All vectors are made up for the tests."""

import numpy as np
import pandas as pd
import pytest

from tenantwatch.llm import hard_negative_mining as mining


def brute(rows, anchors):
    whole = {i: [int(np.floor(256 * float(np.float32(x)))) for x in v] for i, v, _ in rows}
    label = {i: y for i, _, y in rows}
    out = []
    for a in anchors:
        score = {i: sum(x * y for x, y in zip(whole[a], v)) for i, v in whole.items() if i != a}
        near = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in near if label[i] == label[a]][:5]:
            fits = [i for i in near if label[i] != label[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fits[:10], 1)]
    return sorted(out)


@pytest.mark.parametrize("size", [5, 64, 100])
def test_negatives_match_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(mining, "LEAST_BLOCK", 60)
    monkeypatch.setattr(mining, "MOST_BLOCK", 60)
    monkeypatch.setattr(mining, "MOST_ANCHORS", 9)
    r = np.random.default_rng(size)
    centres = r.normal(size=(4, size))
    points = [(centres[i % 4] + r.normal(size=size)) / size**0.5 for i in range(300)]
    rows = [(i, [float(x) for x in p], int(r.integers(0, 5))) for i, p in enumerate(points)]
    rows += [(300 + i, rows[20][1], i % 3) for i in range(40)] + [(400, [0.0] * size, 1)]  # ties and a zero vector
    odd = [(420, None, 1), (440, [], 1), (460, [None] * size, 1), (480, [float("nan")] * size, 1), (500, [float("inf")] * size, 2), (520, rows[0][1], None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    found = sorted(tuple(row) for row in mining.mine_hard_negatives(table, "vec_id % 20 = 0").collect())
    assert found == brute(rows, [i for i, _, _ in rows if i % 20 == 0])


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert mining.mine_hard_negatives(none, "true").count() == 0


def test_intervals_hold_and_rule_out_most_rows():
    points = np.floor(256 * np.random.default_rng(2).normal(size=(3000, 64)) / 8)
    coded = dict(zip(("codes", "scales", "rests"), mining.one_bit_codes(points)), vector=points.astype("<i8"))
    table = pd.DataFrame({name: [row.tobytes() for row in part] for name, part in coded.items()} | {"vec_id": range(3000), "label": 0})
    block, anchor = mining.Block(table), points[7].astype(np.int64)
    true = points @ anchor
    for low, high in block.intervals(anchor, np.arange(3000)):
        assert (low <= true).all() and (true <= high).all()
    left = block.candidates(anchor, np.ones(3000, bool), 10, [(-(1 << 63), (1 << 63) - 1)])
    assert set(np.argsort(-true)[:10]) <= set(left) and len(left) < 300
