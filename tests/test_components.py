import random

import pytest

from tallyhouse.operators.components import connected_components, find_nearest_targets
from tests.helpers import assert_rows, frame, reference_components, group_by_label


def edge_case_graph() -> list[tuple[int, int]]:
    """Return edges forming a long shuffled chain, a cycle, a star, a self-loop and a duplicate."""
    chain = random.Random(1).sample(range(400), 400)
    cycle = [(500 + n, 500 + (n + 1) % 20) for n in range(20)]
    star = [(n, 1000) for n in range(1001, 1300)]
    return [*zip(chain, chain[1:]), *cycle, *star, (-7, -7), (2**62, -1), (-1, 2**62)]


@pytest.mark.parametrize("few_tasks", [True, False])
def test_connected_components_match_reference_implementation(
    spark, settings, few_tasks
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", few_tasks)
    edges = edge_case_graph()
    actual = connected_components(frame(spark, "a bigint, b bigint", edges)).collect()
    assert group_by_label(actual) == reference_components(edges)


def test_empty_graph_has_no_components(spark):
    assert connected_components(frame(spark, "a string, b string", [])).collect() == []


def test_find_nearest_targets_handles_long_chains_and_cycles(spark):
    chain = [(f"n{n + 1}", f"n{n}") for n in range(20)]
    branches = [
        ("tie", "z"),
        ("tie", "n0"),
        ("short", "n9"),
        ("short", "tie"),
        ("z", "n0"),
    ]
    cycles_and_nulls = [("x", "y"), ("y", "x"), ("w", None), (None, "n0"), ("n3", "n5")]
    edges_df = frame(
        spark,
        "start string, end string",
        [*chain, *chain, *branches, *cycles_and_nulls],
    )
    expected = [(f"n{n}", n, "n0") for n in range(21)]
    expected += [("z", 0, "z"), ("tie", 1, "n0"), ("short", 2, "n0")]
    targets_df = frame(spark, "name string", [("n0",), ("z",), ("z",)])
    assert_rows(find_nearest_targets(edges_df, targets_df), expected)
