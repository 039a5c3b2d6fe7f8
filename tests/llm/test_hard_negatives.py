"""Hard negatives against a search through all pairs, on rows made up for the test."""

import math
import random

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, score int"  # two columns share names with others


def plain(rows, every):
    whole = {}
    for i, v, label, *_ in rows:
        if i is None or label is None or v is None or any(x is None or not math.isfinite(x) for x in v):
            continue
        item = (label, [math.floor(256 * x) for x in v])
        whole[i] = min(whole.get(i, item), item)
    out = []
    for a, (label, v) in whole.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in whole.items())
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != a][:5]:
            fit = [(n, i) for n, i, other in scored if other != label and 30 * -p <= 100 * -n <= 90 * -p][:10]
            out += [(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fit, 1)]
    return sorted(out)


def mined(spark, rows, every):
    vectors = hard_negatives.whole_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3))
    return sorted(map(tuple, hard_negatives.mine_hard_negatives(vectors, F.col("id") % every == 0).collect()))


def made_up_rows(seed, count, dimensions, labels):
    r = random.Random(seed)
    centres = [[r.gauss(0, 1) for _ in range(dimensions)] for _ in range(labels)]
    rows = []
    for i in range(count):
        label = r.randrange(labels)
        rows.append((i, [r.gauss(c, 0.5) / 4 for c in centres[r.randrange(labels) if i % 3 else label]], label, "x", 1))
    return rows


@pytest.mark.parametrize("blocks", [(7, 5, 3), (8192, 2048, 4096)])
def test_results_equal_a_search_through_all_pairs(spark, monkeypatch, blocks):
    for name, size in zip(("BLOCK_ROWS", "ANCHOR_ROWS", "ZONE_PAGE"), blocks):
        monkeypatch.setattr(hard_negatives, name, size)
    rows = made_up_rows(1, 160, 4, 3)
    same = [0.25, 0.5, -0.125, 0.0]
    rows += [(1000 + i, same, i % 2, "x", 1) for i in range(40)]  # one very common vector
    rows += [(None, same, 1, "x", 1), (2000, None, 1, "x", 1), (2010, same, None, "x", 1), (2020, [0.5, None], 1, "x", 1),
             (2030, [float("nan")], 1, "x", 1), (2040, [float("inf")], 1, "x", 1), (2050, [], 1, "x", 1), (2060, [0.75], 0, "x", 1),
             (1010, same, 0, "x", 1), (3000, same, 77, "x", 1)]
    assert mined(spark, rows, 10) == plain(rows, 10) != []


def test_zones_leave_blocks_out():
    import numpy as np
    import pandas as pd

    zones = pd.DataFrame({"block": [0, 1, 2], "size": 50, "first_label": [1, 1, 2], "last_label": [1, 1, 2],
                          "low": [[90], [10], [50]], "high": [[99], [20], [60]]})
    anchors = pd.DataFrame({"id": [7], "label": [1], "vector": [np.array([1])],
                            "windows": [[{"low": -1000, "high": 1000}]]})
    assert hard_negatives._needed_blocks(anchors, zones, 1, 5, True)["block"].tolist() == [0]
    assert hard_negatives._needed_blocks(anchors, zones, 1, 5, False)["block"].tolist() == [2]
    anchors["windows"] = [[{"low": 70, "high": 1000}]]
    assert hard_negatives._needed_blocks(anchors, zones, 1, 5, False)["block"].tolist() == []


def test_empty_and_very_large_numbers(spark):
    assert mined(spark, [], 1) == []
    large = [(i, [3.0e12 * (i + 1), 1.0], i % 2, "x", 1) for i in range(6)]
    got = mined(spark, large, 1)
    assert all(-(1 << 55) <= r[4] <= 1 << 55 for r in got)
