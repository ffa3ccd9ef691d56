import random

import pytest

from tallyhouse.operators.components import connected_components
from tests import brute_force
from tests.support import as_multiset

pytestmark = pytest.mark.usefixtures("spread_out")


def test_matches_brute_force_on_path_star_and_random_edges(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(-5_000, 5_000), 3_000)
    path_nodes = nodes[:1_000]
    star_nodes = nodes[1_000:2_000]
    sparse_nodes = nodes[2_000:]
    edges = list(zip(path_nodes, path_nodes[1:]))
    edges += [(max(star_nodes), node) for node in star_nodes]
    edges += [
        (rng.choice(sparse_nodes), rng.choice(sparse_nodes)) for _ in range(450)
    ] * 2

    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )

    roots = brute_force.component_roots(edges)
    assert as_multiset(components_df) == as_multiset(
        [(node, root) for node, root in roots.items() if node != root]
    )


def test_ignores_self_loops(spark):
    assert connected_components(
        spark.createDataFrame([(1, 1)], "a bigint, b bigint")
    ).isEmpty()
