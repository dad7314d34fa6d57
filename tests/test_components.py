"""Connected components of graphs made up for the tests."""

import random

from roamlake.operators.social import connected_components


def test_long_chains_take_few_rounds(spark):
    order = list(range(600))
    random.Random(2).shuffle(order)
    chains = [order[:400], order[400:599]]
    edges = [(a, b) for chain in chains for a, b in zip(chain, chain[1:])] + [(order[599], order[599])]
    cuts = []

    def cut(df):
        cuts.append(1)
        return df.checkpoint()

    found = {r.node: r.label for r in connected_components(
        spark.createDataFrame(edges, "src int, dst int"), cut).collect()}
    assert found == {n: min(chain) for chain in [*chains, [order[599]]] for n in chain}
    assert len(cuts) <= 20
    assert connected_components(spark.createDataFrame([], "src int, dst int"), cut).count() == 0
