"""Test the shared operators against brute-force reference implementations."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations, combinations_with_replacement, pairwise

import numpy as np
import pytest

from footfall.actions import local_frame
from footfall.functions.times import DAY, HOUR
from footfall.operators.absorption import compute_absorption_probability
from footfall.operators.components import connected_components
from footfall.operators.cooccurrence import count_cooccurrences
from footfall.operators.funnel import compute_funnel_depth
from footfall.operators.sequences import with_next, with_next_within
from tests.builders import to_datetime, event, make_events_df
from tests.support import assert_rows


def generate_user_histories(seed, users, length, names):
    """Generate time-ordered (time, name) pairs for each user, starting just before a month boundary."""
    rng = random.Random(seed)
    gaps = [timedelta(microseconds=1), timedelta(minutes=20), HOUR, 11 * HOUR, DAY]
    histories = {}
    for user in range(users):
        time = to_datetime("2022-10-30 20:00")
        histories[user] = [
            (time := time + rng.choice(gaps), rng.choice(names))
            for _ in range(rng.randint(1, length))
        ]
    return histories


def histories_to_events(spark, histories):
    return make_events_df(
        spark, [event(user, *row) for user, rows in histories.items() for row in rows]
    )


def test_with_next_finds_next_row_across_hour_boundaries(spark):
    histories = generate_user_histories(1, users=20, length=30, names=["a", "b", None])
    pairs = [
        (user, *pair)
        for user, rows in histories.items()
        for pair in pairwise([*rows, (None, None)])
    ]
    result_df = with_next(histories_to_events(spark, histories), "event")
    assert_rows(
        result_df.select("distinct_id", "event_time", "next_event_time", "next_event"),
        [(user, time, *next_row) for user, (time, _), next_row in pairs],
    )


@pytest.mark.parametrize("gap", [timedelta(minutes=20), HOUR, DAY])
def test_with_next_within_finds_next_event_across_time_buckets(spark, gap):
    histories = generate_user_histories(1, users=60, length=30, names="ab")
    pairs = [
        (user, *pair)
        for user, rows in histories.items()
        for pair in pairwise([*rows, (datetime.max, None)])
    ]
    result_df = with_next_within(histories_to_events(spark, histories), gap, "event")
    assert_rows(
        result_df.select("distinct_id", "event_time", "next_event"),
        [
            (user, time, name if next_time - time <= gap else None)
            for user, (time, _), (next_time, name) in pairs
        ],
    )


@pytest.mark.parametrize(
    "steps, limit", [("abcd", DAY), ("aba", HOUR), ("ab", 40 * DAY), ("c", DAY)]
)
def test_funnel_depth_matches_brute_force(spark, steps, limit):
    histories = generate_user_histories(2, users=300, length=14, names="abcd")
    max_depths = {}
    for user, rows in histories.items():
        for depth in range(1, len(steps) + 1):
            for candidate in combinations(rows, depth):
                if (
                    "".join(name for _, name in candidate) == steps[:depth]
                    and candidate[-1][0] - candidate[0][0] <= limit
                ):
                    max_depths[user, candidate[0][0].date().replace(day=1)] = depth
    assert len(steps) in max_depths.values()
    assert_rows(
        compute_funnel_depth(histories_to_events(spark, histories), steps, limit),
        [(*key, n) for key, n in max_depths.items()],
    )


def test_cooccurrence_counts_each_pair_in_code_point_order(spark):
    rng = random.Random(3)
    items = ["", "a", "B", "ｓ", "\U0001f41f", *map(str, range(40))]
    groups = [
        sorted(rng.sample(items, rng.choice([1, 1, 2, 5, len(items)])))
        for _ in range(200)
    ]
    members_df = local_frame(
        spark,
        [(n, item) for n, group in enumerate(groups) for item in group],
        "g int, item string",
    )
    expected = Counter(
        pair for group in groups for pair in combinations_with_replacement(group, 2)
    )
    expected[None, None] = len(groups)
    assert_rows(
        count_cooccurrences(members_df.repartition(5, "g"), ["g"], "item"),
        [(*pair, n) for pair, n in expected.items()],
    )


@pytest.mark.parametrize("chunk_size", [7, 1_000_000])
def test_connected_components_handles_chain_star_and_isolated_pair(spark, chunk_size):
    rng = random.Random(4)
    chain = rng.sample([f"c{n}" for n in range(60)], 60)
    star = ["shared", *[f"h{n}" for n in range(100)]]
    edges = [
        *pairwise(chain),
        *[(star[0], leaf) for leaf in star[1:]],
        ("h1", "h2"),
        ("h2", "h1"),
    ]
    edges += [("ｓ", "\U0001f41f"), ("self", "self"), ("lone", None)]
    components_df = connected_components(
        local_frame(spark, edges, "a string, b string"), chunk_size
    )
    groups = [chain, star, ["ｓ", "\U0001f41f"]]
    assert_rows(
        components_df,
        [
            (node, min(group))
            for group in groups
            for node in group
            if node != min(group)
        ],
    )


def test_connected_components_matches_set_merging_on_random_graph(spark):
    rng = random.Random(7)
    edges = [(rng.randrange(900), rng.randrange(900)) for _ in range(600)] + list(
        pairwise(range(1000, 1200))
    )
    group_by_node = {}
    for edge in edges:
        merged = set(edge).union(*[group_by_node.get(node, ()) for node in edge])
        group_by_node |= dict.fromkeys(merged, merged)
    components_df = connected_components(
        local_frame(spark, edges, "a bigint, b bigint"), chunk_size=1
    )
    assert_rows(
        components_df,
        [
            (node, min(group))
            for node, group in group_by_node.items()
            if node != min(group)
        ],
    )


def test_absorption_probability_matches_linear_system_solution(spark):
    transitions = [
        ("a", "a", 50),
        ("a", "b", 30),
        ("a", None, 90),
        ("b", "a", 1),
        ("b", "c", 2),
        ("b", None, 9),
    ]
    transitions += [
        ("c", "goal", 1),
        ("c", "dead", 1),
        ("goal", "a", 3),
        ("dead", "dead", 5),
        ("dead", None, 1),
    ]
    states = sorted({state for state, _, _ in transitions})
    transition_matrix = np.zeros((len(states), len(states)))
    for state, successor, count in transitions:
        if successor and state != "goal":
            transition_matrix[states.index(state), states.index(successor)] = (
                count / sum(n for s, _, n in transitions if s == state)
            )
    expected = np.linalg.solve(
        np.eye(len(states)) - transition_matrix, [state == "goal" for state in states]
    )

    transitions_df = local_frame(
        spark, transitions, "state string, successor string, count bigint"
    )
    probabilities = dict(
        compute_absorption_probability(transitions_df, "goal").collect()
    )
    assert probabilities == pytest.approx(
        dict(zip(states, expected, strict=True)), abs=1e-11
    )
    assert (probabilities["dead"], probabilities["goal"]) == (0, 1)
    with pytest.raises(RuntimeError, match="not settled"):
        compute_absorption_probability(transitions_df, "goal", max_passes=1)


def test_absorption_probability_converges_in_few_passes_on_long_chain(spark):
    states = [*map(str, range(20_000, 0, -1)), "goal"]
    transitions = [(*edge, 9999) for edge in pairwise(states)] + [
        (state, None, 1) for state in states
    ]
    probabilities_df = compute_absorption_probability(
        local_frame(spark, transitions, "state string, successor string, count bigint"),
        "goal",
        20,
    )
    assert_rows(
        probabilities_df,
        [("goal", 1.0), *[(state, 0.9999 ** int(state)) for state in states[:-1]]],
    )
