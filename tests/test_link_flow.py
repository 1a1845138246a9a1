"""Amounts that flow along links, on made-up data."""

from __future__ import annotations

import numpy as np

from quarry.operators.link_flow import LinkFlow


def test_a_round_sends_one_row_per_pair_of_blocks(spark):
    # Three blocks; every vertex of the first two links twice to one and once to another vertex.
    nodes = [(block << 16) + place for block in (0, 1, 5) for place in range(40)]
    links = {node: [nodes[i % 7], nodes[i % 7], nodes[-1 - i]] for i, node in enumerate(nodes[:80])}
    flow = LinkFlow(spark.createDataFrame([(n,) for n in nodes], "node bigint"), spark.createDataFrame(list(links.items()), "node bigint, to array<bigint>"))

    def react(state, incoming):
        return state + incoming, incoming, float(incoming.max())

    amounts = {n: float(i) for i, n in enumerate(nodes)}
    begun = flow.start(spark.createDataFrame(list(amounts.items()), "node bigint, amount double"))
    once = flow.rounds(begun, react, 1)
    assert flow.change(once) == len(nodes) - 1
    assert once.where("state is null").count() <= 9
    expected = dict(amounts)
    for node, to in links.items():
        for target in to:
            expected[target] += amounts[node] / 3
    found = {r.node: r.amount for r in flow.amounts(flow.rounds(begun, react, 2)).collect()}
    flow.release()
    assert found.keys() == expected.keys()
    assert np.allclose([found[n] for n in nodes], [expected[n] for n in nodes])
