"""Minimum covariance determinant (MCD) estimation for any number of groups of any size.

Implements the concentration step (C-step) of Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum
Covariance Determinant Estimator" (1999): select the rows nearest to the current estimate and refit on them.
Each step is one aggregation over all rows. It sums their moments in narrow distance buckets (*shells*), so the
task that refits a group receives only a few hundred shells, with the nearest rows in the innermost ones.

Vectors must be scaled so that one unit is the smallest meaningful difference. Every covariance is regularised by
adding the identity matrix, which keeps it invertible when most rows are identical or a group is very small.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.operators.lookup import skew_aware_lookup
from footfall.scratch import IterativeMaterializer

_ESTIMATE_SCHEMA = (
    "struct<center: array<double>, whitening: array<double>, log_determinant: double>"
)
_FITS_SCHEMA = (
    f"group string, rows bigint, estimates array<{_ESTIMATE_SCHEMA}>, gain double"
)
# Squared distances within a shell differ by about 3%. The last shell is the overflow bucket for values above a few million.
_SHELLS_PER_LOG, _LAST_SHELL = 32, 480


def chi_squared_cdf(value: float, dof: int) -> float:
    """Compute the chi-squared CDF using the series expansion of the incomplete gamma function."""
    shape, half_value = dof / 2, value / 2
    return sum(
        math.exp(
            (shape + k) * math.log(half_value) - half_value - math.lgamma(shape + k + 1)
        )
        for k in range(1000)
    )


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Compute the inverse of ``chi_squared_cdf`` by bisection."""
    low, high = 0.0, 1000.0
    while high - low > 1e-6:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_squared_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def squared_mahalanobis_distance(n_features: int) -> Column:
    """Return the squared Mahalanobis distance of the ``vector`` column from the ``estimate`` column."""
    whitened_terms = (
        " + ".join(
            f"estimate.whitening[{i * n_features + j}] * (vector[{j}] - estimate.center[{j}])"
            for j in range(i + 1)
        )
        for i in range(n_features)
    )
    return F.expr(" + ".join(f"pow({term}, 2)" for term in whitened_terms))


def _initialize_estimates(vectors_df: DataFrame, n_features: int) -> DataFrame:
    """Build two initial ``estimates`` per group with identity covariance, at its mean and its coordinate-wise median."""
    initial_fields = F.lit(np.eye(n_features).ravel().tolist()).alias(
        "whitening"
    ), F.lit(math.inf).alias("log_determinant")
    coordinates = [F.col("vector")[i] for i in range(n_features)]
    centers = F.array(*map(F.avg, coordinates)), F.array(
        *(F.percentile_approx(x, 0.5, 100) for x in coordinates)
    )
    estimates = F.array(
        *(F.struct(center.alias("center"), *initial_fields) for center in centers)
    )
    return vectors_df.groupBy("group").agg(
        F.count("*").alias("rows"), estimates.alias("estimates")
    )


def _apply_concentration_step(
    vectors_df: DataFrame, fits_df: DataFrame, n_features: int, support_fraction: float
) -> DataFrame:
    """Apply one C-step to each estimate, reporting each group's largest decrease in log determinant as ``gain``."""
    consistency_factor = support_fraction / chi_squared_cdf(
        chi_squared_quantile(support_fraction, n_features), n_features + 2
    )
    lower_indices = np.tril_indices(n_features)
    schema = to_arrow_schema(StructType.fromDDL(_FITS_SCHEMA))

    def estimate_from_shells(counts: np.ndarray, sums: np.ndarray) -> dict:
        """Fit an estimate to the nearest ``support_fraction`` of rows, giving the boundary shell a partial weight."""
        n_support = math.ceil(support_fraction * counts.sum())
        moments = (
            np.clip((n_support - counts.cumsum()) / counts + 1, 0, 1) @ sums / n_support
        )
        center = moments[:n_features]
        second_moments = np.zeros((n_features, n_features))
        second_moments[lower_indices] = second_moments.T[lower_indices] = moments[
            n_features:
        ]
        cholesky_factor = np.linalg.cholesky(
            consistency_factor * (second_moments - np.outer(center, center))
            + np.eye(n_features)
        )
        log_determinant = 2 * np.log(cholesky_factor.diagonal()).sum()
        return {
            "center": center,
            "whitening": np.linalg.inv(cholesky_factor).ravel(),
            "log_determinant": log_determinant,
        }

    def refit_group(shells: pa.Table) -> pa.Table:
        shells = shells.sort_by("shell")
        init_ids, counts, prev_log_dets = (
            shells[name].to_numpy() for name in ("start", "rows", "before")
        )
        sums = (
            shells["sums"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(shells), -1)
        )
        init_masks = [init_ids == init_id for init_id in np.unique(init_ids)]
        estimates = [
            estimate_from_shells(counts[mask], sums[mask]) for mask in init_masks
        ]
        gain = max(
            prev_log_dets[mask][0] - fit["log_determinant"]
            for mask, fit in zip(init_masks, estimates, strict=True)
        )
        return pa.table(
            [shells["group"][:1], [counts[init_masks[0]].sum()], [estimates], [gain]],
            schema=schema,
        )

    moment_terms = [f"vector[{i}]" for i in range(n_features)] + [
        f"vector[{i}] * vector[{j}]" for i, j in zip(*lower_indices, strict=True)
    ]
    shell = F.least(
        F.floor(_SHELLS_PER_LOG * F.log1p(squared_mahalanobis_distance(n_features))),
        F.lit(_LAST_SHELL),
    )
    joined_df = skew_aware_lookup(
        vectors_df, fits_df, "group", "estimates", weight="rows", spread_by=["vector"]
    )
    exploded_df = joined_df.select(
        "group", "vector", F.posexplode("estimates").alias("start", "estimate")
    )
    shells_df = exploded_df.groupBy("group", "start", shell.alias("shell")).agg(
        F.count("*").alias("rows"),
        F.expr(f"array({', '.join(f'sum({term})' for term in moment_terms)})").alias(
            "sums"
        ),
        F.min("estimate.log_determinant").alias("before"),
    )
    return shells_df.groupBy("group").applyInArrow(refit_group, _FITS_SCHEMA)


def fit_robust_covariance(
    vectors_df: DataFrame,
    n_features: int,
    support_fraction: float = 0.75,
    tolerance: float = 0.05,
    max_steps: int = 20,
) -> DataFrame:
    """Return the number of ``rows`` and the MCD ``estimate`` for each ``group``.

    The input needs a string ``group`` column and a ``vector`` column of length ``n_features``. The estimate uses
    the most tightly clustered ``support_fraction`` of rows, with a consistency correction for normal data.
    Iteration stops when no log determinant decreases by at least ``tolerance``, or after ``max_steps``, and the
    initialization that reached the smaller determinant is selected. Every step is materialized, so losing an
    executor recomputes at most one step.
    """
    materializer = IterativeMaterializer("estimates")
    fits_df = materializer.advance(_initialize_estimates(vectors_df, n_features))
    for _ in range(max_steps):
        fits_df = materializer.advance(
            _apply_concentration_step(vectors_df, fits_df, n_features, support_fraction)
        )
        if fits_df.where(F.col("gain") >= tolerance).isEmpty():
            break
    log_dets = F.col("estimates.log_determinant")
    best_estimate = F.element_at(
        "estimates", F.array_position(log_dets, F.array_min(log_dets)).cast("int")
    )
    return fits_df.select("group", "rows", best_estimate.alias("estimate"))
