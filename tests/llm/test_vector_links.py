"""Linked embeddings against comparing every pair."""

import math

import numpy as np
import pytest

from brickyard.llm import vector_links

KIND = "vec_id bigint, embedding array<float>, label int, class string"


def made_up(rng, groups=25, size=12, width=30):
    centres = rng.normal(size=(groups, width))
    return [(c + rng.normal(size=width) * rng.choice([0.05, 0.2, 0.35])) for c in centres for _ in range(size)]


@pytest.mark.parametrize("block", [4_000, 7])
def test_links_equal_all_pairs(spark, block):
    rng = np.random.default_rng(block)
    vectors = [np.float32(v).tolist() for v in made_up(rng)]
    vectors += [vectors[0]] * 5 + [[2 * v for v in vectors[0]]]
    rows = [(i, v, i % 3, "clash") for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 30, [], [math.nan] * 30, [None] * 30, [math.inf] + [1.0] * 29, [1.0, 2.0]]
    rows += [(1000 + i, v, None, None) for i, v in enumerate(odd)] + [rows[3]]
    got = {r["vec_id"]: r for r in vector_links.link(spark.createDataFrame(rows, KIND), block=block).collect()}
    assert len(got) == len(vectors) + len(odd)
    x = vector_links.unit(np.asarray(vectors, np.float64))
    near = x @ x.T >= 0.9
    np.fill_diagonal(near, False)
    found = sum(got[i]["n_links"] for i in range(len(x)))
    assert 0.97 * near.sum() <= found <= near.sum()
    assert all(got[i]["n_links"] <= near[i].sum() for i in range(len(x)))
    assert got[0]["n_links"] >= 6 and got[len(x) - 1]["component_id"] == got[0]["component_id"] == 0
    for i in range(len(x)):
        c = got[i]["component_id"]
        assert c <= i and got[i]["kept"] == (c == i) and got[c]["component_id"] == c
    assert all((got[1000 + i]["n_links"], got[1000 + i]["component_id"]) == (0, 1000 + i) for i in range(len(odd)))


def test_no_vectors(spark):
    assert vector_links.link(spark.createDataFrame([], KIND)).count() == 0
    assert vector_links.link(spark.createDataFrame([(4, None, 1, "")], KIND)).collect() == [(4, 0, 4, True)]


def test_recall_with_many_lists(spark):
    # Made-up vectors without clusters, each with one neighbour between a cosine of 1 and just under the threshold.
    rng = np.random.default_rng(8)
    own = vector_links.unit(rng.normal(size=(20_500, 32)))
    near = own + vector_links.unit(rng.normal(size=own.shape)) * rng.uniform(0.05, 0.46, (len(own), 1))
    x = np.concatenate([own, near]).astype(np.float32)
    assert len(x) > 200 ** 2  # so there are more than 200 lists
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<float>")
    unit = vector_links.unit(x.astype(np.float64))
    links = sum(int((part @ unit.T >= 0.9).sum()) - len(part) for part in np.array_split(unit, 20))
    found = sum(r["n_links"] for r in vector_links.link(rows.repartition(8)).select("n_links").collect())
    assert 0.98 * links <= found <= links
