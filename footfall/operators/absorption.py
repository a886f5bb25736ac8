"""Markov chain absorption: the probability that a random walk reaches a goal state before it terminates.

Each state has an equation: its probability is the weighted sum of its successors' probabilities. Each pass
selects the states that are cheapest to eliminate and substitutes their equations with a join. Rare states are
eliminated first and add few terms, and along chains and cycles the path length covered doubles with each pass.
At convergence, equations refer only to the goal and the terminal state. The same algorithm runs at every scale.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.scratch import IterativeMaterializer

MAX_PASSES = 200
# Each pass selects the states that cost at most this multiple of the median, so at least half of them.
_COST_SPREAD = 8
# A term below this fraction of its equation's current goal probability has no effect in double precision.
_NEGLIGIBLE_WEIGHT = 1e-18
_MIN_WEIGHT = 1e-300


def _normalize_equations(terms: DataFrame, goal: str) -> DataFrame:
    """Remove self-loops, normalize each state's weights to sum to 1, and prune negligible terms."""
    by_transition = terms.filter(
        ~F.col("state").eqNullSafe(F.col("successor"))
    ).groupBy("state", "successor")
    window = Window.partitionBy("state")
    weight = F.col("weight")
    successor = F.col("successor")
    normalized = by_transition.agg(
        (F.sum(weight) / F.sum(F.sum(weight)).over(window)).alias("weight")
    )
    threshold = F.greatest(
        _NEGLIGIBLE_WEIGHT * F.max(F.when(successor == goal, weight)).over(window),
        F.lit(_MIN_WEIGHT),
    )
    return (
        normalized.withColumn("kept", weight >= threshold).filter("kept").drop("kept")
    )


def _compute_elimination_costs(terms: DataFrame, goal: str) -> DataFrame:
    """Count the terms that eliminating each remaining ``successor`` would produce (in-degree times out-degree)."""
    endpoints = terms.selectExpr(
        "stack(2, successor, 1, 0, state, 0, 1) AS (successor, inward, outward)"
    )
    by_successor = endpoints.filter(F.col("successor") != goal).groupBy("successor")
    return by_successor.agg((F.sum("inward") * F.sum("outward")).alias("cost")).filter(
        "cost > 0"
    )


def _substitute_equations(
    terms: DataFrame, states_to_eliminate: DataFrame
) -> DataFrame:
    equations = terms.toDF("successor", "after", "share").join(
        states_to_eliminate, "successor", "left_semi"
    )
    return terms.join(equations, "successor", "left").selectExpr(
        "state",
        "IF(share IS NULL, successor, after) AS successor",
        "weight * coalesce(share, 1) AS weight",
    )


def compute_absorption_probability(
    transitions: DataFrame, goal: str, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Compute the ``probability`` of reaching ``goal`` from each ``state``; exactly 0 where it is unreachable.

    ``transitions`` holds the ``count`` per ``state`` and ``successor``, with a null successor where a walk ended.
    It is read twice, so it should be materialized. Every walk must terminate. Raises ``RuntimeError``
    instead of returning a partial result if the computation doesn't converge within ``max_passes``.
    """
    materializer = IterativeMaterializer("equations")
    initial_terms = transitions.filter(F.col("state") != goal).selectExpr(
        "state", "successor", "count AS weight"
    )
    terms = materializer.advance(_normalize_equations(initial_terms, goal))
    for _ in range(max_passes):
        costs = _compute_elimination_costs(terms, goal)
        median_cost = costs.agg(F.percentile_approx("cost", 0.5)).first()[0]
        if median_cost is None:
            states = (
                transitions.select("state")
                .distinct()
                .join(terms.filter(F.col("successor") == goal), "state", "left")
            )
            probability = F.when(F.col("state") == goal, 1.0).otherwise(
                F.coalesce("weight", F.lit(0.0))
            )
            return states.select("state", probability.alias("probability"))
        states_to_eliminate = costs.filter(F.col("cost") <= _COST_SPREAD * median_cost)
        terms = materializer.advance(
            _normalize_equations(
                _substitute_equations(terms, states_to_eliminate), goal
            )
        )
    raise RuntimeError(f"the chances have not settled after {max_passes} passes")
