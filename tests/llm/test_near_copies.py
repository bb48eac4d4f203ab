import random

import numpy as np
import pytest

from pricelake.llm import simhash
from pricelake.llm.components import connected_components
from pricelake.llm.staging import Staging
from tests.llm.frames import no_documents, odd_documents


def _groups(prints, distance):
    """Smallest linked index of each fingerprint, by comparing all of them."""
    root = list(range(len(prints)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(prints):
        for j in range(i):
            if (int(a) ^ int(prints[j])).bit_count() <= distance:
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return [find(i) for i in range(len(prints))]


@pytest.mark.parametrize("most", [1024, 16])
def test_links_of_crowded_fingerprints(spark, monkeypatch, most):
    """Groups over the size for one task are split without losing a link."""
    monkeypatch.setattr(simhash, "MAX_GROUP", most)
    rng = random.Random(5)
    centre = [rng.getrandbits(64) for _ in range(6)]
    values = sorted({c ^ sum(1 << b for b in rng.sample(range(0, 64, 5), rng.randint(0, 4)))
                     for c in centre for _ in range(40)})
    signed = [v - 2**64 if v >> 63 else v for v in values]
    staging = Staging(spark, "test")
    links = simhash.near_fingerprints(spark.createDataFrame([(v,) for v in signed], "fp long"), 2, staging)
    root = {r["node"]: r["root"] for r in connected_components(links, staging).collect()}
    want = _groups(values, 2)
    got = [root.get(v, v) for v in signed]
    assert len(set(zip(want, got))) == len(set(want)) == len(set(got))


def test_thresholds_cover_every_split():
    costs = [[1.0, 50.0, 99.0], [900.0, 950.0, 999.0], [2.0, 3.0, 99.0]]
    chosen = simhash.allot_thresholds(costs, 2)
    assert sum(chosen) == 0 and chosen[1] == -1


def test_correlated_bits_share_a_part():
    rng = np.random.default_rng(0)
    bits = rng.integers(0, 2, (4000, 64)).astype(float)
    bits[:, 40] = bits[:, 3]
    chains = simhash.group_bits(len(bits), bits.T @ bits, 3)
    assert sorted(b for c in chains for b in c) == list(range(64))
    assert any({3, 40} <= set(c) for c in chains)


def test_odd_documents(spark):
    rows = simhash.near_duplicates(odd_documents(spark)).collect()
    assert len(rows) == 11
    by_id = {r["doc_id"]: r for r in rows}
    assert by_id[2]["component_id"] == 1
    assert by_id[3]["fingerprint"] == "0" * 16
    assert by_id[3]["component_id"] == by_id[4]["component_id"] == by_id[5]["component_id"] == 3
    assert simhash.near_duplicates(no_documents(spark)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7), (3, 4)], "u long, v long")
    found = {r["node"]: r["root"] for r in connected_components(edges, Staging(spark, "test")).collect()}
    assert found == {**{i: 0 for i in range(1, 61)}, 101: 100}
