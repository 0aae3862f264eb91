"""Segment each series' history into calm, trending and turbulent regimes.

Daily log returns are treated as the emissions of a hidden Markov model, and the Viterbi algorithm
finds the most likely state sequence. Returns are normalized by each series' typical volatility,
so regimes are relative to that series rather than to other coins.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.operators.returns import with_log_returns
from pricelake.schemas import SERIES_KEY

# Each state's regime, and the mean and standard deviation of its normalized returns.
STATES = (
    ("calm", 0.0, 0.8),
    ("trending", 1.0, 0.8),
    ("trending", -1.0, 0.8),
    ("turbulent", 0.0, 2.5),
)
# Log-likelihood penalty for a state transition. A higher cost gives longer segments.
SWITCH_COST = 3.0

# The median absolute value of a standard normal variable.
_HALF_NORMAL_MEDIAN = 0.6745
# Volatility floor, so that tiny fluctuations in a pegged price are not classified as turbulent.
_MIN_TYPICAL_MOVE = 0.002


def detect_market_regimes(
    gold: DataFrame, switch_cost: float = SWITCH_COST
) -> DataFrame:
    """Return one row per regime segment, covering each series' days with a positive average price.

    Trends have a ``direction``, up or down, and a reversal starts a new segment. ``start_date`` is
    the transition date from ``previous_regime`` and ``previous_direction``. ``change_pct`` is the
    segment's compounded return and ``daily_volatility`` the root mean square of its log returns.
    """
    day_window = Window.partitionBy(*SERIES_KEY).orderBy("metric_date")
    regimes = F.array(*[F.lit(regime) for regime, _, _ in STATES])
    drift = F.array(*[F.lit(mean) for _, mean, _ in STATES])[F.col("state")]
    direction = F.when(drift > 0, "up").when(drift < 0, "down").alias("direction")
    segment_window = Window.partitionBy(*SERIES_KEY).orderBy("spell_no")
    state_changed = ~F.col("state").eqNullSafe(F.lag("state").over(day_window))
    return (
        _decode_daily_states(gold, switch_cost)
        .withColumn("changes", state_changed)
        .withColumn("spell_no", F.count_if("changes").over(day_window).cast("int"))
        .groupBy(
            *SERIES_KEY, "spell_no", regimes[F.col("state")].alias("regime"), direction
        )
        .agg(
            F.min("metric_date").alias("start_date"),
            F.max("metric_date").alias("end_date"),
            F.count("*").cast("int").alias("day_count"),
            F.expr("expm1(sum(log_return)) * 100 as change_pct"),
            F.expr("sqrt(avg(log_return * log_return)) as daily_volatility"),
        )
        .withColumn("previous_regime", F.lag("regime").over(segment_window))
        .withColumn("previous_direction", F.lag("direction").over(segment_window))
    )


def _decode_daily_states(gold: DataFrame, switch_cost: float) -> DataFrame:
    @F.arrow_udf("array<int>")
    def decode(histories: pa.Array) -> pa.Array:
        lengths = histories.value_lengths().to_numpy()
        sequence_mask = np.arange(lengths.max(initial=1)) < lengths[:, None]
        returns = np.full(sequence_mask.shape, np.nan)
        returns[sequence_mask] = histories.flatten().to_numpy(zero_copy_only=False)
        states = viterbi_decode(returns, switch_cost)[sequence_mask]
        return pa.ListArray.from_arrays(
            np.r_[0, lengths.cumsum()], pa.array(states, pa.int32())
        )

    scale_expr = f"greatest(median(abs(log_return)) / {_HALF_NORMAL_MEDIAN}, {_MIN_TYPICAL_MOVE}d)"
    return (
        with_log_returns(gold)
        .groupBy(*SERIES_KEY)
        .agg(
            F.expr("sort_array(collect_list(struct(metric_date, log_return))) as days"),
            F.expr(scale_expr).alias("usual_move"),
        )
        .withColumn(
            "state", decode(F.expr("transform(days.log_return, r -> r / usual_move)"))
        )
        .select(*SERIES_KEY, F.inline(F.arrays_zip("days", "state")))
        .select(*SERIES_KEY, "days.*", "state")
    )


def viterbi_decode(returns: np.ndarray, switch_cost: float) -> np.ndarray:
    """Return the most likely state sequence for each row (series). NaN is a missing observation."""
    means, stddevs = np.array([state[1:] for state in STATES]).T
    state_ids = np.arange(len(STATES), dtype=np.int8)
    scores = np.zeros((len(returns), len(STATES)))
    backpointers = []
    for day_returns in returns.T:
        switch_scores = scores.max(1, keepdims=True) - switch_cost
        best_state = scores.argmax(1, keepdims=True).astype(np.int8)
        backpointers.append(np.where(scores >= switch_scores, state_ids, best_state))
        log_likelihood = -0.5 * (
            (day_returns[:, None] - means) / stddevs
        ) ** 2 - np.log(stddevs)
        scores = np.maximum(scores, switch_scores) + np.nan_to_num(log_likelihood)

    path = [scores.argmax(1)]
    for step in backpointers[:0:-1]:
        path.append(step[np.arange(len(returns)), path[-1]])
    return np.column_stack(path[::-1])
