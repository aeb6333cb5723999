"""Estimate the incremental signups from each channel's spend.

Daily signups are modelled by Poisson regression: a baseline with trend, yearly seasonality and
day-of-week effects, multiplied by each channel's lift. Spend has a lagged effect (adstock, or
carry-over) and diminishing returns (saturation). Because lift is multiplicative, attributed
signups can never exceed total signups. See Jin et al., "Bayesian methods for media mix modeling
with carryover and shape effects", 2017.

Spark aggregates spend and customers to one row per calendar day. Only that series, whose length
is independent of data volume, is fitted with NumPy.
"""

from collections.abc import Sequence
from itertools import combinations, product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, to_date, try_divide, when

from spendloom.analytics.customers import signups
from spendloom.functions.numbers import safe_divide, sum_or_zero, cents_to_usd
from spendloom.models.calendar import build_date_dimension, in_calendar
from spendloom.models.spend import get_spend_in_range
from spendloom.operators.frames import (
    collect_bounded,
    create_small_dataframe,
    union_by_name,
)
from spendloom.sources.feeds import PLATFORMS
from spendloom.sources.tables import read_ads, read_channels, read_snapshots

# Fraction of a day's effect that carries over to the next day.
ADSTOCK_RATES = (0.0, 0.2, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
# Spend that yields half the maximum effect, as a multiple of mean daily spend.
HALF_SATURATIONS = (0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0, 2.8, 4.0)
RESPONSE_PARAM_GRID = list(product(ADSTOCK_RATES, HALF_SATURATIONS))
# Normal prior with standard deviation 1 on a channel's maximum log lift.
LIFT_PENALTY = 1.0
# Seasonality is always fitted. With this prior, a short series widens the interval instead.
SEASON_PENALTY = 1.0
CYCLES_PER_YEAR = (1, 2)
MIN_DAYS = 56
HOLDOUT_DAYS = 28
IRLS_ITERATIONS = 8
NUM_DRAWS = 500
DRAW_BATCH_SIZE = 25
# Use a plain dict because functions wrapped in ``functools.cache`` are not pickled by value.
_NOISE_CACHE: dict[tuple[int, ...], tuple[np.ndarray, ...]] = {}


def media_mix_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute signups to channel spend, accounting for adstock, saturation and seasonality.

    Returns one row per channel, with a 90% interval. ``signups`` is the total for the period. The
    holdout errors are the daily mean absolute error on the last four weeks when held out of the
    fit, with and without the channels. If the channels do not reduce the error, or the interval
    includes 0, the data shows no clear effect. At least eight weeks of data are required, and
    ``no_estimate_because`` gives the reason when there is no estimate.
    """
    series = build_daily_series(
        get_spend_in_range(read_ads(spark, data_dir)), read_snapshots(spark, data_dir)
    )
    days = sorted(collect_bounded(series, "calendar days"))
    spend_indices = [index for index, day in enumerate(days) if day.spend_rows]
    days = days[spend_indices[0] : spend_indices[-1] + 1] if spend_indices else []
    daily_signups = np.array([day.signups for day in days], dtype=float)
    cents = np.array([day.cents for day in days], dtype=np.int64).reshape(
        -1, len(PLATFORMS)
    )

    skip_reason = get_insufficient_data_reason(daily_signups)
    estimates = (
        [()] * len(PLATFORMS)
        if skip_reason
        else estimate_attribution(daily_signups, cents / 100)
    )
    rows = [
        (
            platform,
            len(days),
            int(total_cents),
            int(daily_signups.sum()),
            skip_reason,
            *estimate,
        )
        for platform, total_cents, estimate in zip(
            PLATFORMS, cents.sum(axis=0), estimates
        )
    ]
    attributed = col("attributed_signups")
    schema = "platform string, day_count int, cents bigint, signups bigint, lack string"
    schema += "".join(f", {name} double" for name in Attribution._fields)
    channels = create_small_dataframe(spark, rows, schema)
    return channels.join(read_channels(spark, data_dir), "platform", "left").select(
        "platform",
        "channel_name",
        "channel_group",
        "day_count",
        cents_to_usd("cents").alias("spend_usd"),
        "signups",
        attributed,
        "attributed_low",
        "attributed_high",
        safe_divide(attributed, col("signups")).alias("attributed_share"),
        try_divide(col("cents") / 100, attributed).alias("usd_per_attributed_signup"),
        "carry_over",
        "half_saturation_usd",
        "holdout_error",
        "baseline_holdout_error",
        col("lack").alias("no_estimate_because"),
    )


def build_daily_series(spend: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Aggregate ``signups`` and per-platform ``cents`` by calendar day before the last snapshot."""
    events = union_by_name(
        [
            build_date_dimension(spend.sparkSession).select(
                col("date_day").alias("day")
            ),
            spend.select(col("spend_date").alias("day"), "platform", "spend_cents"),
            signups(snapshots).filter(in_calendar(col("day"))),
        ]
    )
    cents = [
        sum_or_zero(when(col("platform") == name, col("spend_cents")))
        for name in PLATFORMS
    ]
    days = events.groupBy("day").agg(
        count("customer_id").alias("signups"),
        count("platform").alias("spend_rows"),
        array(*cents).alias("cents"),
    )
    return days.filter(col("day") < snapshots.agg(to_date(F.max("run_ts"))).scalar())


class Attribution(NamedTuple):
    """Attribution estimates for one channel."""

    attributed_signups: float
    attributed_low: float
    attributed_high: float
    carry_over: float
    half_saturation_usd: float
    holdout_error: float
    baseline_holdout_error: float


def get_insufficient_data_reason(daily_signups: np.ndarray) -> str | None:
    """Return the reason the daily signup series cannot be fitted, or None if it can."""
    if len(daily_signups) < MIN_DAYS:
        return f"fewer than {MIN_DAYS} days"
    return None if daily_signups.any() else "no signups"


def estimate_attribution(
    daily_signups: np.ndarray, spend: np.ndarray, day: np.ndarray | None = None
) -> list[Attribution]:
    """Estimate per-channel attribution from daily signups and a days-by-channels spend matrix.

    For a series with gaps, ``day`` gives each row's offset in days from the first row.
    """
    day = np.arange(len(spend)) if day is None else day
    responses = _compute_responses(spend, day)
    baseline = _build_baseline_terms(day)
    fit = _IrlsFit(daily_signups, responses, baseline)
    shares = np.quantile(fit.plausible_shares(), [0.5, 0.05, 0.95], axis=0)
    counts = (shares * daily_signups.sum()).round(2)
    holdout_fits = [
        _IrlsFit(daily_signups[:-HOLDOUT_DAYS], media, baseline)
        for media in (responses, responses[:0])
    ]
    errors = [
        np.abs(model.expected - daily_signups)[-HOLDOUT_DAYS:].mean()
        for model in holdout_fits
    ]
    mean_spend = spend.clip(min=0).mean(axis=0)
    return [
        Attribution(
            *counts[:, channel],
            carry_over,
            half_saturation * mean_spend[channel],
            *errors,
        )
        for channel, (carry_over, half_saturation) in enumerate(
            RESPONSE_PARAM_GRID[choice] for choice in fit.choices
        )
    ]


class _IrlsFit:
    """Iteratively reweighted least squares (IRLS) fit that selects each channel's response curve.

    The baseline is solved once per iteration, leaving one equation per channel, so many candidate
    curves can be evaluated at once. If ``daily_signups`` is shorter than the spend series,
    ``expected`` holds predictions for the remaining days.
    """

    def __init__(
        self, daily_signups: np.ndarray, responses: np.ndarray, baseline: np.ndarray
    ):
        self.joined = daily_signups
        self.responses = responses
        self.baseline = baseline
        self.known = np.ascontiguousarray(responses[..., : len(daily_signups)])
        self.squares = self.known**2
        self.channels = np.arange(len(responses))
        self.choices = np.zeros(len(responses), int)
        self.expected = (daily_signups + max(daily_signups.mean(), 0.01)) / 2
        season_penalties = [SEASON_PENALTY] * 2 * len(CYCLES_PER_YEAR)
        self.penalty = np.diag(
            [1e-3] * (baseline.shape[1] - len(season_penalties)) + season_penalties
        )
        for _ in range(IRLS_ITERATIONS):
            self._reweight()
            weights = np.zeros(0)
            for channel in self.channels:
                scores, candidate_weights = self._try_shapes(self.choices, [channel])
                self.choices[channel] = scores.argmax()
                weights = candidate_weights[:, self.choices[channel]]
            selected = self.channels, self.choices
            baseline_weights = (
                self.baseline_weights - weights @ self.displaced[selected]
            )
            self.expected = np.exp(
                (weights @ responses[selected] + baseline @ baseline_weights).clip(
                    -30, 30
                )
            )

    def plausible_shares(self) -> np.ndarray:
        """Sample each channel's share of total signups from the approximate posterior.

        Most of the uncertainty comes from different response curves fitting almost equally well,
        so curves are sampled by likelihood first, then weights around their fitted values.
        """
        dispersion = self._dispersion()
        gumbels, normals = _get_noise(
            NUM_DRAWS, len(self.channels), self.baseline.shape[1]
        )
        choices, weights = self._draw_shapes(gumbels * (2 * dispersion))
        weights = (
            weights + self._deviations(choices, normals) * dispersion**0.5
        ).clip(min=0)
        draws = []
        for start in range(0, NUM_DRAWS, DRAW_BATCH_SIZE):
            batch = slice(start, start + DRAW_BATCH_SIZE)
            responses = self.responses[self.channels, choices[batch]]
            lift = np.maximum(weights[batch, None] @ responses, 1e-12)
            # Allocate incremental signups (relative to zero spend) in proportion to channel lift.
            signups_per_lift = np.expm1(-lift) / lift * -self.expected
            draws.append(
                (signups_per_lift @ responses.swapaxes(1, 2))[:, 0] * weights[batch]
            )
        return np.concatenate(draws) / self.expected.sum()

    def _reweight(self) -> None:
        """Refit the baseline alone and partial it out of each candidate response curve."""
        mean = self.mean = self.expected[: len(self.joined)]
        baseline = self.baseline[: len(mean)]
        target = mean * np.log(mean) + self.joined - mean
        weighted = baseline * mean[:, None]
        moments = target @ baseline
        self.baseline_gram = weighted.T @ baseline + self.penalty
        whitening = np.linalg.inv(np.linalg.cholesky(self.baseline_gram))
        self.baseline_weights = whitening @ moments @ whitening
        self.baseline_explained = self.baseline_weights @ moments
        self.overlap = self.known @ weighted
        self.whitened = self.overlap @ whitening.T
        self.displaced = self.whitened @ whitening
        self.diagonal = (
            self.squares @ mean + LIFT_PENALTY - (self.whitened**2).sum(axis=2)
        )
        self.moments = self.known @ (target - weighted @ self.baseline_weights)

    def _try_shapes(
        self, choices: Sequence[int], free: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return explained sums of squares and channel weights, with a grid axis per free channel."""
        num_channels = len(choices)
        indexers = [
            (i, slice(None) if i in free else curve) for i, curve in enumerate(choices)
        ]

        def align_axes(values: np.ndarray, *channels: int) -> np.ndarray:
            return values.reshape(
                [len(RESPONSE_PARAM_GRID) if i in channels else 1 for i in free]
            )

        system = np.empty(
            (num_channels, num_channels + 1, *[len(RESPONSE_PARAM_GRID)] * len(free))
        )
        for i, indexer in enumerate(indexers):
            system[i, i], system[i, -1] = align_axes(
                self.diagonal[indexer], i
            ), align_axes(self.moments[indexer], i)
        for a, b in combinations(
            sorted(indexers, key=lambda indexer: indexer[0] in free), 2
        ):
            gram = (self.known[a] * self.mean) @ self.known[b].T
            gram = gram - self.whitened[a] @ self.whitened[b].T
            system[a[0], b[0]] = system[b[0], a[0]] = align_axes(gram, a[0], b[0])
        weights = _solve_nonnegative_least_squares(system)
        return (self.baseline_explained + (weights * system[:, -1]).sum(axis=0)).round(
            6
        ), weights

    def _draw_shapes(self, noise: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gibbs-sample the response curves and return each draw's curve indices and fitted weights.

        Scores are cached per channel pair, so a two-channel model needs one table for all draws.
        """
        choices = self.choices.tolist()
        cache = {}
        sampled_choices = []
        fitted_weights = []
        pairs = [range(i, min(i + 2, len(choices))) for i in range(0, len(choices), 2)]
        for gumbels in noise:
            for pair in pairs:
                first, last = pair[0], pair[-1]
                key = first, *choices[:first], *choices[last + 1 :]
                if key not in cache:
                    cache[key] = self._try_shapes(choices, pair)
                scores, weights = cache[key]
                if first != last:
                    curve = choices[first] = (
                        scores[:, choices[last]] + gumbels[first]
                    ).argmax()
                    scores, weights = scores[curve], weights[:, curve]
                choices[last] = (scores + gumbels[last]).argmax()
            sampled_choices.append(tuple(choices))
            fitted_weights.append(weights[:, choices[-1]])
        return np.array(sampled_choices), np.array(fitted_weights)

    def _deviations(self, choices: np.ndarray, normals: np.ndarray) -> np.ndarray:
        """Transform standard normal draws into deviations from the fitted channel weights."""
        unique_choices, inverse = np.unique(choices, axis=0, return_inverse=True)
        num_channels = len(self.channels)
        num_params = normals.shape[1]
        gram = np.zeros((len(unique_choices), num_params, num_params))
        # The Cholesky factorization reads only the lower triangle.
        gram[:, num_channels:, num_channels:] = self.baseline_gram
        gram[:, num_channels:, :num_channels] = self.overlap[
            self.channels, unique_choices
        ].swapaxes(1, 2)
        diagonal = self.squares @ self.mean + LIFT_PENALTY
        gram[:, self.channels, self.channels] = diagonal[self.channels, unique_choices]
        for a, b in combinations(self.channels, 2):
            products = (self.known[a] * self.mean) @ self.known[b].T
            gram[:, b, a] = products[unique_choices[:, a], unique_choices[:, b]]
        chol = np.linalg.cholesky(gram)[inverse.ravel()]
        deviations = normals.copy()
        for i in reversed(range(num_params)):
            deviations[:, i] /= chol[:, i, i]
            deviations[:, :i] -= chol[:, i, :i] * deviations[:, i, None]
        return deviations[:, :num_channels]

    def _dispersion(self) -> float:
        """Estimate overdispersion from weekly totals, since daily residuals are autocorrelated."""
        week_starts = np.arange(0, len(self.joined), 7)
        observed, expected = (
            np.add.reduceat(daily, week_starts)
            for daily in (self.joined, self.expected)
        )
        return max(1.0, ((observed - expected) ** 2).sum() / expected.sum())


def _get_noise(
    draws: int, channels: int, baseline_terms: int
) -> tuple[np.ndarray, ...]:
    """Return cached Gumbel noise for curves and normal noise for weights, shared by all series."""
    key = draws, channels, baseline_terms
    if key not in _NOISE_CACHE:
        rng = np.random.default_rng(0)
        sizes = (channels, len(RESPONSE_PARAM_GRID)), channels + baseline_terms
        samples = [
            (rng.gumbel(size=sizes[0]), rng.normal(size=sizes[1])) for _ in range(draws)
        ]
        _NOISE_CACHE[key] = tuple(map(np.array, zip(*samples)))
    return _NOISE_CACHE[key]


def _compute_responses(spend: np.ndarray, day: np.ndarray) -> np.ndarray:
    """Apply adstock and saturation to spend. The result is indexed by channel, curve and day."""
    decays = np.vander(ADSTOCK_RATES, day[-1] + 1, increasing=True)
    # Truncate the decay kernels: products that underflow are slow and contribute nothing.
    lags = (decays > 1e-100).sum(axis=1)
    totals = decays.cumsum(axis=1)[:, day]
    responses = []
    for daily_spend in spend.clip(min=0).T:
        dense_spend = np.bincount(day, daily_spend)
        adstock = [
            np.convolve(dense_spend, decay[:lag])[day]
            for decay, lag in zip(decays, lags)
        ]
        normalized = (adstock / totals)[:, None]
        half_saturations = np.array(HALF_SATURATIONS)[:, None] * (
            daily_spend.mean() or 1.0
        )
        responses.append(
            (normalized / (normalized + half_saturations)).reshape(
                len(RESPONSE_PARAM_GRID), -1
            )
        )
    return np.array(responses)


def _build_baseline_terms(day: np.ndarray) -> np.ndarray:
    years = day / 365.25
    weekdays = [day % 7 == weekday for weekday in range(7)]
    fourier_terms = [
        fn(2 * np.pi * n * years) for n in CYCLES_PER_YEAR for fn in (np.sin, np.cos)
    ]
    return np.column_stack([*weekdays, years, years**2, *fourier_terms])


def _solve_nonnegative_least_squares(system: np.ndarray) -> np.ndarray:
    """Solve for the channel weights, fixing negative weights at zero and refitting.

    The first two axes hold the augmented normal equations; the rest are batch dimensions.
    """
    num_channels = len(system)
    active = np.ones(system[:, -1].shape, bool)
    while True:
        rows = system.copy()
        for i in range(num_channels):
            pivot = rows[i] / rows[i, i] * active[i]
            rows -= rows[:, i, None] * pivot
            rows[i] = pivot
        weights = rows[:, -1]
        is_negative = weights < 0
        if not is_negative.any():
            return weights
        active &= ~(
            is_negative
            & np.equal.outer(np.arange(num_channels), weights.argmin(axis=0))
        )
