"""Tests for distributed union-find against an in-memory reference implementation."""

import random

import pytest

from starcast.llm import union_find
from tests.llm.support import create_df, find_component_roots
from tests.support import collect_rows


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("links_per_block", [700, 10**6])
def test_components_match_reference_for_chains_hubs_and_duplicate_edges(
    spark, monkeypatch, links_per_block
):
    monkeypatch.setattr(union_find, "LINKS_PER_BLOCK", links_per_block)
    rng = random.Random(0)
    chain = [(node, node + 1) for node in range(1500)]
    hub = [(2**63 - 1, -(2**63) + node) for node in range(1500)]
    sparse = [
        (rng.randrange(5000, 6500), rng.randrange(5000, 6500)) for _ in range(900)
    ]
    edges = [*chain, *hub, *sparse, (9000, 9001), (9001, 9000)]
    edges = [edge for edge in rng.sample(edges, len(edges)) if edge[0] != edge[1]]
    actual = collect_rows(
        union_find.connected_components(create_df(spark, edges, union_find.EDGE_SCHEMA))
    )
    assert sorted(actual) == sorted(
        find_component_roots(set(sum(edges, ())), edges).items()
    )


def test_empty_edge_list_returns_no_components(spark):
    assert (
        union_find.connected_components(
            create_df(spark, [], union_find.EDGE_SCHEMA)
        ).count()
        == 0
    )
