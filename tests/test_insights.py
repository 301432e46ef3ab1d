"""Type suggestions, linked accounts and the expense forecast."""

import os

from ledgerspark.operators.components import connected_components


def test_components_of_long_chain_and_hub(spark):
    # A chain of 300 nodes given in scrambled order, a hub with 50 spokes in
    # a second group, and a lone pair in that group.
    order = [(i * 7919) % 299 for i in range(299)]
    chain = [(1, f"n{i + 1:03d}", f"n{i:03d}") for i in order]
    hub = [(2, "hub", f"s{i:02d}") for i in range(50)]
    rows = chain + hub + [(2, "x", "y"), (2, "y", "x")]
    edges = spark.createDataFrame(rows, "g long, src string, dst string")
    got = {(r.g, r.node): r.component for r in connected_components(edges, "g").collect()}
    expected = {(1, f"n{i:03d}"): "n000" for i in range(300)}
    expected.update({(2, "hub"): "hub"})
    expected.update({(2, f"s{i:02d}"): "hub" for i in range(50)})
    expected.update({(2, "x"): "x", (2, "y"): "x"})
    assert got == expected
