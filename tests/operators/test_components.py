import random

from statloom.operators.components import connected_components, group_linked_rows
from tests.support import create_df, rows


def compute_reference_roots(edges: list[tuple]) -> list[tuple]:
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )


def test_components_match_reference_for_chain_star_and_random_edges(spark):
    rng = random.Random(5)
    chain = rng.sample(range(-30, 30), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(800, 890)),
        (7000, 7000),
    ]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(120)]
    components_df = connected_components(
        create_df(spark, "a BIGINT, b BIGINT", edges * 2)
    )
    assert rows(components_df) == compute_reference_roots(edges)


def test_long_chain_does_not_cause_query_plan_explosion(spark):
    components_df = connected_components(
        spark.range(5000).selectExpr("id", "id + 1 AS next")
    )
    assert rows(components_df.groupBy("root").count()) == [(0, 5000)]


def test_links_rows_on_any_non_null_match_key(spark):
    records = [
        (4, "a", "x"),
        (2, "a", "y"),
        (3, "b", "y"),
        (5, None, None),
        (6, None, None),
    ]
    firms_df = create_df(
        spark, "id BIGINT, name STRING, contact STRING", [*records, (7, "x", "a")]
    )
    groups_df = group_linked_rows(firms_df, "id", [["name"], ["contact"]])
    assert rows(groups_df) == [
        (2, 2, 3),
        (3, 2, 3),
        (4, 2, 3),
        (5, 5, 1),
        (6, 6, 1),
        (7, 7, 1),
    ]
