"""Connected components and the identity links built on them."""

from __future__ import annotations

import random

from hoopla.operators.graph import connected_components
from hoopla.operators.quality import player_identity_links


def components(edges):
    label = {n: n for e in edges for n in e}
    for _ in label:
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_equal_spreading_the_smallest_label(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(150)] + [(500, 500)]
    got = connected_components(spark.createDataFrame([*edges, (7000, None)], "a long, b long"), "a", "b")
    assert {r["node"]: r["component"] for r in got.collect()} == components(edges)


def test_long_chains_of_ids_and_names_are_linked(spark):
    # made-up rows: each id shares a name with the next one
    rows = [(f"id{i:03}", f"name {i + k}") for i in range(60) for k in (0, 1)] + [("alone", "other"), (None, "name 1")]
    got = player_identity_links(spark.createDataFrame(rows, "player_id string, player_name string")).collect()
    links = {r["player_id"]: (r["component"], r["component_size"]) for r in got}
    assert links == {**{f"id{i:03}": ("id000", 60) for i in range(60)}, "alone": ("alone", 1)}
