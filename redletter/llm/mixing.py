"""Resample a corpus to target mixture weights using soft domain assignments.

A document with ``n`` tokens, sampling rate ``r`` and domain posterior ``p`` contributes
``n * r * p`` expected tokens to that domain and ``n * r`` to its source. Rates are fitted to the
targets by least squares with projected gradient descent. Each step is one aggregation over all
documents. Per-source state stays in a DataFrame and only per-domain sums are collected, so the
number of sources is unlimited. Overlapping memberships would make plain gradient steps oscillate,
so the gradient is preconditioned by the overlap. Only DataFrame functions are used.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    count,
    element_at,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from redletter.functions.planning import with_pushdown_barrier, constant_array
from redletter.llm.columns import deterministic_uniform, temp_column_name
from redletter.llm.id_filter import split_by_ids
from redletter.operators.skew import broadcast_if_small
from redletter.sources.scratch import materialise

STEPS_PER_TABLE = 10

# A document's domain and source memberships sum to 2, so a damping of 2 prevents overshooting.
_LEAST_DAMPING = 1e-6
_FIRST_DAMPING = 1e-3
_SAFE_DAMPING = 2.0
_CONVERGENCE_TOLERANCE = 1e-3

# A reduced token budget stays this far below its upper bound, where convergence is slow.
_MARGIN = 0.005

# Approximate broadcast size of one source row (name and steps), measured in plain join keys.
_KEYS_PER_SOURCE = 16

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MixTargets:
    """Target composition of the mix. Unlisted domains and sources are unconstrained.

    Attributes:
        domains: Target share of the mix's tokens for each domain.
        sources: Target share for each source, as a mapping or a DataFrame with one ``share`` per
            ``source``.
        token_share: Size of the mix as a multiple of the corpus token count. None selects the
            largest feasible size, to within half a percent.
        max_rate: Maximum sampling rate per document.
        tolerance: Fitting stops when every residual is within this fraction of the mix size.
            Source residuals are summed, since a single source may be smaller than the tolerance.
        max_steps: Maximum number of steps. Fitting also stops when the loss no longer improves.
    """

    domains: Mapping[str, float]
    sources: Mapping[str, float] | DataFrame = field(default_factory=dict)
    token_share: float | None = 1.0
    max_rate: float = 4.0
    tolerance: float = 2e-4
    max_steps: int = 100


def tempered_source_weights(scored_df: DataFrame, exponent: float) -> DataFrame:
    """Return a target ``share`` per ``source``, proportional to ``n_tokens ** exponent``.

    The combined share of the non-null sources is preserved. The null source is unconstrained.
    """
    by_source = scored_df.groupBy("source").agg(F.sum("n_tokens").alias("n_tokens"))
    sizes_df = materialise(by_source.filter("n_tokens > 0"), "source-sizes")
    source_tokens = when(col("source").isNotNull(), col("n_tokens"))
    weight = F.pow(source_tokens, exponent)
    scale = (
        sizes_df.agg(F.sum(source_tokens) / F.sum("n_tokens") / F.sum(weight)).first()[
            0
        ]
        or 0.0
    )
    return sizes_df.dropna(subset="source").select(
        "source", (weight * scale).alias("share")
    )


def fit_sampling_rates(
    scored_df: DataFrame, domains: Sequence[str], targets: MixTargets
) -> DataFrame:
    """Add a fitted ``rate`` and sampled ``n_copies`` to ``predict_domain_posteriors`` output.

    Each squared residual is divided by the token count of its domain or source. Rates start equal
    and change only as much as needed, so identical documents get identical rates. Targets with no
    available tokens are ignored. Infeasible targets log a warning and yield the closest mix. Empty
    input returns no rows. ``scored_df`` is scanned many times, so it should be materialised.

    If ``token_share`` is None, the budget starts at the limit set by the scarcest domain or source
    and is reduced only when a step proves it infeasible. If no budget is feasible, the initial one
    is used.
    """
    if unknown := set(targets.domains) - set(domains):
        raise ValueError(f"the classifier does not know the domains {sorted(unknown)}")
    shares_df = _build_source_shares_df(scored_df, targets.sources)
    if (
        min(targets.domains.values(), default=0) < 0
        or not shares_df.filter("share < 0").isEmpty()
    ):
        raise ValueError("a target weight is negative")

    rates_df = _optimise_rates(
        _initial_rates(scored_df, domains, targets, shares_df), targets
    )
    return rates_df.withColumn(
        "n_copies", floor(col("rate") + deterministic_uniform("doc_id", lit("mix")))
    )


def apply_sampling_rates(docs: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Repeat each row ``n_copies`` times, columns unchanged. Rows without a rate are kept once.

    Only rows with ``n_copies != 1`` are shuffled.
    """
    n_copies_col = temp_column_name(docs, "n_copies")
    copy_col = temp_column_name(docs, "copy")
    counts_df = rates_df.filter("n_copies != 1").select(
        "doc_id", col("n_copies").alias(n_copies_col)
    )
    matched_df, unmatched_df = split_by_ids(docs, counts_df)
    copies = explode(array_repeat(lit(0), coalesce(n_copies_col, lit(1)).cast("int")))
    resampled_df = matched_df.join(counts_df, "doc_id", "left").withColumn(
        copy_col, copies
    )
    return unmatched_df.unionByName(resampled_df.drop(n_copies_col, copy_col))


@dataclass(frozen=True)
class _Residuals:
    """Differences between the target and expected token counts for a set of rates.

    Attributes:
        domains: Target minus expected tokens for each constrained domain.
        worst: The largest absolute domain residual, or the sum of absolute source residuals if
            that is greater.
        loss: The weighted sum of squares to minimise.
        asked: The weighted sum of target shares, using the last step as dual variables.
        offered: The maximum weighted token total that any rates can reach with the same dual
            variables. A feasible mix therefore has at most ``offered / asked`` tokens.
    """

    domains: np.ndarray
    worst: float
    loss: float
    asked: float
    offered: float


@dataclass(frozen=True)
class _Rates:
    """Optimiser state: a table of base rates plus pending steps that are replayed on each pass.

    A step has one delta per domain and one per source. Each document's rate is updated by the
    membership-weighted sum of those deltas, then clipped to its bounds.

    Attributes:
        rows: The documents, with their ``rate`` before the pending steps.
        sources: One row per ``source``, including null, with its ``available`` tokens, ``share``
            (null if unconstrained) and ``steps``. Each step adds the aggregates from ``after``.
        n_sources: Row count of ``sources``.
        available: Token count per domain at a rate of 1.
        shares: Target shares by domain index, for domains with both a target and tokens.
        max_rate: Upper bound on the sampling rate.
        steps: Per-domain deltas of each pending step.
    """

    rows: DataFrame
    sources: DataFrame
    n_sources: int
    available: np.ndarray
    shares: Mapping[int, float]
    max_rate: float
    steps: Sequence[Sequence[float]] = ()

    def stored(self) -> DataFrame:
        return materialise(self._moved().select(self.rows.columns), "rates")

    def settled(self) -> "_Rates":
        """Materialise the rates and clear the pending steps once they reach ``STEPS_PER_TABLE``."""
        if len(self.steps) < STEPS_PER_TABLE:
            return self
        sources = self.sources.withColumn("steps", constant_array([], "DOUBLE"))
        return replace(self, rows=self.stored(), sources=sources, steps=())

    def after(self, domain_step: Sequence[float], source_step: Column) -> "_Rates":
        """Apply one step and return the new state with recomputed per-source aggregates.

        ``tokens`` holds the token count per domain, and ``shared`` the overlap of each domain pair.
        The overlap excludes documents whose rate is at a bound, since their updates are clipped.
        ``raised`` holds the tokens that the step's rate increases would add without clipping.
        """
        sources = self.sources.withColumn("steps", array_append("steps", source_step))
        updated = replace(self, sources=sources, steps=[*self.steps, domain_step])
        rate, n_tokens = col("rate"), col("n_tokens")
        probs = [col("posterior")[d] for d in range(len(self.available))]
        unclipped_tokens = when(
            (rate > 0) & (rate < self.max_rate), n_tokens
        ).otherwise(0)
        tokens = array(*[F.sum(n_tokens * rate * p) for p in probs])
        overlap = array(
            *[array(*[F.sum(unclipped_tokens * p * q) for q in probs]) for p in probs]
        )
        delta = element_at("steps", -1) + sum(
            p * step for p, step in zip(probs, domain_step)
        )
        added_tokens = F.sum(n_tokens * greatest(delta, lit(0.0))).alias("raised")
        by_source = updated._moved().groupBy("source", "available", "share", "steps")
        sums_df = by_source.agg(
            tokens.alias("tokens"), overlap.alias("shared"), added_tokens
        )
        return replace(updated, sources=materialise(sums_df, "source-sums"))

    def scarcest_share(self) -> float:
        """Return the largest ``token_share`` feasible for each domain and source individually."""
        total = self.available.sum() or 1.0
        by_source = self.sources.agg(F.min(try_divide("available", "share"))).first()[0]
        by_domain = [
            self.available[d] / share for d, share in self.shares.items() if share
        ]
        return round(
            float(self.max_rate * min(total, by_source or total, *by_domain) / total), 8
        )

    def misses(self, budget: float) -> _Residuals:
        source_residual = self._source_miss(budget)
        shares = np.array([*self.shares.values()])
        *domain_totals, source_error, loss, weighted_target, added_tokens = (
            self._summed(
                *[col("tokens")[d] for d in self.shares],
                F.abs(source_residual),
                source_residual**2 / col("available"),
                col("share") * element_at("steps", -1),
                col("raised"),
            )
        )
        residuals = budget * shares - domain_totals
        loss += np.sum(residuals**2 / self.available[[*self.shares]])
        weighted_target += sum(
            share * self.steps[-1][d] for d, share in self.shares.items()
        )
        max_error = np.abs(residuals).max(initial=source_error)
        return _Residuals(
            residuals, max_error, loss, weighted_target, self.max_rate * added_tokens
        )

    def step(
        self, budget: float, residuals: _Residuals, damping: float
    ) -> tuple[list[float], Column]:
        """Compute the damped least-squares steps for the domains and the sources.

        Sources are disjoint, so each source step is determined by the domain steps. Eliminating
        the source steps leaves one equation per domain (the Schur complement).
        """
        domain_ids = [*self.shares]
        overlap = col("shared")
        source_residual = self._source_miss(budget)
        unclipped = [self._over_domains(overlap[d]) for d in range(len(self.available))]
        pivot = when(
            col("share").isNotNull(), sum(unclipped) + damping * col("available")
        )
        step = np.zeros(len(self.available))
        if domain_ids:
            pairs = [(d, e) for d in domain_ids for e in domain_ids]
            sums = self._summed(
                *[
                    overlap[d][e] - zeroifnull(unclipped[d] * unclipped[e] / pivot)
                    for d, e in pairs
                ],
                *[unclipped[d] * source_residual / pivot for d in domain_ids],
            )
            *schur_rows, source_correction = np.reshape(sums, (-1, len(domain_ids)))
            damped_matrix = np.array(schur_rows) + damping * np.diag(
                self.available[domain_ids]
            )
            step[domain_ids] = np.linalg.solve(
                damped_matrix, residuals.domains - source_correction
            )
        # Round so that Spark's floating-point summation order does not affect the rates.
        step = step.round(8).tolist()
        remaining_residual = source_residual - sum(
            unclipped[d] * step[d] for d in domain_ids
        )
        return step, zeroifnull(F.round(remaining_residual / pivot, 8))

    def _moved(self) -> DataFrame:
        def apply_step(rate: Column, step: Column) -> Column:
            domain_ids = range(len(self.available))
            domain_delta = sum(
                col("posterior")[d] * step["domains"][d] for d in domain_ids
            )
            new_rate = rate + domain_delta + step["steps"]
            return least(greatest(new_rate, lit(0.0)), lit(self.max_rate))

        sources = self.sources.select(
            col("source").alias("name"), "available", "share", "steps"
        )
        sources = broadcast_if_small(sources, self.n_sources * _KEYS_PER_SOURCE)
        joined_df = self.rows.join(sources, col("source").eqNullSafe(col("name")))
        steps = arrays_zip(
            constant_array(self.steps, "ARRAY<DOUBLE>").alias("domains"), "steps"
        )
        return joined_df.withColumn(
            "rate", with_pushdown_barrier(aggregate(steps, "rate", apply_step))
        )

    def _source_miss(self, budget: float) -> Column:
        return col("share") * budget - self._over_domains(col("tokens"))

    def _over_domains(self, values: Column) -> Column:
        return sum(values[d] for d in range(len(self.available)))

    def _summed(self, *columns: Column) -> list[float]:
        return [
            total or 0.0 for total in self.sources.agg(*map(F.sum, columns)).first()
        ]


def _build_source_shares_df(
    scored_df: DataFrame, shares: Mapping[str, float] | DataFrame
) -> DataFrame:
    if isinstance(shares, DataFrame):
        return shares.select("source", "share")
    rows = [
        {"source": source, "share": float(share)} for source, share in shares.items()
    ]
    shares_array = constant_array(rows, "STRUCT<source: STRING, share: DOUBLE>")
    return scored_df.sparkSession.range(1, numPartitions=1).select(inline(shares_array))


def _initial_rates(
    scored_df: DataFrame,
    domains: Sequence[str],
    targets: MixTargets,
    shares_df: DataFrame,
) -> _Rates:
    """Build the initial optimiser state, with every document at a rate of 1."""
    docs = scored_df.select(
        "doc_id", "source", "n_tokens", "posterior", lit(1.0).alias("rate")
    )
    domain_ids = range(len(domains))
    tokens = array(*[F.sum(col("n_tokens") * col("posterior")[d]) for d in domain_ids])
    sums_df = docs.groupBy("source").agg(
        F.sum("n_tokens").alias("available"), tokens.alias("tokens")
    )
    share = when(col("available") > 0, col("share"))
    steps = constant_array([], "DOUBLE")
    joined_df = sums_df.join(shares_df, "source", "left").withColumns(
        {"share": share, "steps": steps}
    )
    sources = materialise(joined_df, "source-sums")

    totals = [zeroifnull(F.sum(col("tokens")[d])) for d in domain_ids]
    n_sources, *available = sources.agg(count("*"), *totals).first()
    shares = {
        d: targets.domains[name]
        for d, name in enumerate(domains)
        if name in targets.domains and available[d] > 0
    }
    return _Rates(
        docs, sources, n_sources, np.array(available), shares, float(targets.max_rate)
    )


def _optimise_rates(initial: _Rates, targets: MixTargets) -> DataFrame:
    auto_budget = targets.token_share is None
    total_tokens = float(initial.available.sum())
    initial_share = initial.scarcest_share() if auto_budget else targets.token_share
    budget = initial_share * total_tokens
    rates = initial.after([0.0] * len(initial.available), lit(initial_share - 1.0))
    residuals = rates.misses(budget)
    damping = _FIRST_DAMPING
    for _ in range(targets.max_steps):
        if residuals.worst <= targets.tolerance * budget:
            break
        candidate = rates.after(*rates.step(budget, residuals, damping))
        new_residuals = candidate.misses(budget)
        improvement = 1 - new_residuals.loss / residuals.loss
        if improvement > 0:
            rates = candidate.settled()
            residuals = new_residuals
        # Do not reduce the budget for residuals that are within tolerance.
        relaxed_target = new_residuals.asked - targets.tolerance * max(
            map(abs, candidate.steps[-1])
        )
        if (
            reduce_budget := auto_budget
            and new_residuals.offered < relaxed_target * budget
        ):
            share = round(
                (1 - _MARGIN) * new_residuals.offered / relaxed_target / total_tokens, 8
            )
            if share <= targets.tolerance * initial_share:
                return _optimise_rates(
                    initial, replace(targets, token_share=initial_share)
                )
            budget = share * total_tokens
            residuals = rates.misses(budget)
        if improvement > _CONVERGENCE_TOLERANCE:
            damping = max(damping / 4, _LEAST_DAMPING)
        elif damping < _SAFE_DAMPING:
            damping = min(damping * 16, _SAFE_DAMPING)
        elif not reduce_budget:
            break

    log.info(
        "the mix is to hold %.0f tokens, from a corpus of %.0f", budget, total_tokens
    )
    if residuals.worst > targets.tolerance * budget:
        log.warning(
            "the mix of %.0f tokens misses a target by %.0f", budget, residuals.worst
        )
    return rates.stored()
