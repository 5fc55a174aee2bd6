"""Compute model features and the forward volatility target from ticks.

Each product is a separate time series, ordered by ``ts``, ``sequence_num`` and the tick ID.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, unix_micros

from tickvol.config import DEFAULTS, Config
from tickvol.frames import with_sql
from tickvol.functions.aggregates import Count, Last, Max, Moments, Sum
from tickvol.functions.quotes import (
    book_imbalance,
    log_return,
    midprice,
    relative_spread,
)
from tickvol.functions.times import SECOND
from tickvol.operators.timeline import Timeline, apply_over_timeline
from tickvol.schemas import FEATURE_NUMERIC_COLUMNS, FEATURES, TARGET

QUOTE_METRICS = (
    "midprice",
    "midprice_returns",
    "bid_ask_spread",
    "order_book_imbalance",
)

_RETURN_MOMENTS = {"moments": Moments("midprice_returns")}
# Sample standard deviation of the returns. A result within the rounding error of the mean is
# treated as 0, so that constant returns yield exactly 0.
_STDDEV_SQL = """
    CASE WHEN moments.n < 2 THEN NULL
         WHEN sqrt(moments.variance) <= abs(moments.mean) * moments.n * pow(2, -52) THEN 0D
         ELSE sqrt(moments.variance * moments.n / (moments.n - 1)) END
"""


def quote_metrics(ticks: DataFrame, id_column: str = "tick_id") -> DataFrame:
    """Compute the midprice, log return, relative spread and order book imbalance of each tick."""
    return _compute_per_product(ticks, id_column, _with_returns, QUOTE_METRICS)


def rolling_features(
    ticks: DataFrame, config: Config = DEFAULTS, id_column: str = "tick_id"
) -> DataFrame:
    """Compute features for each tick with a return and at least one other return in its window."""
    window = config.window_size * SECOND

    def compute(quotes: DataFrame, timeline: Timeline) -> DataFrame:
        return _with_trailing_features(
            _with_returns(quotes, timeline), timeline, window
        )

    return _compute_per_product(
        ticks, id_column, compute, ("midprice", *FEATURES), back=window
    )


def training_set(
    ticks: DataFrame, config: Config = DEFAULTS, id_column: str = "tick_id"
) -> DataFrame:
    """Build rolling feature rows with the standard deviation of their returns over the next horizon."""
    window = config.window_size * SECOND
    horizon = config.prediction_horizon * SECOND

    def compute(quotes: DataFrame, timeline: Timeline) -> DataFrame:
        rows = _with_trailing_features(
            _with_returns(quotes, timeline), timeline, window
        )
        return _with_target(rows, timeline, horizon)

    return _compute_per_product(
        ticks, id_column, compute, FEATURE_NUMERIC_COLUMNS, window, horizon
    )


def targets(
    ticks: DataFrame, config: Config = DEFAULTS, id_column: str = "tick_id"
) -> DataFrame:
    """Return the same rows and targets as :func:`training_set` without computing the features."""
    window = config.window_size * SECOND
    horizon = config.prediction_horizon * SECOND

    def compute(quotes: DataFrame, timeline: Timeline) -> DataFrame:
        marked = _mark_feature_rows(_with_returns(quotes, timeline), timeline, window)
        rows = marked.where("is_feature_row")
        return _with_target(rows, timeline, horizon)

    return _compute_per_product(ticks, id_column, compute, (TARGET,), window, horizon)


def with_label_complete(
    rows: DataFrame, ticks: DataFrame, config: Config = DEFAULTS
) -> DataFrame:
    """Flag rows whose prediction horizon ends at or before the latest timestamp in ``ticks``."""
    (max_tick_time,) = ticks.agg(F.max(unix_micros("ts"))).first()
    horizon_end = unix_micros("ts") + config.prediction_horizon * SECOND
    return rows.withColumn("label_complete", horizon_end <= lit(max_tick_time))


def with_forward_volatility(
    query_points: DataFrame, ticks: DataFrame, config: Config = DEFAULTS
) -> DataFrame:
    """Compute the target at arbitrary timestamps, which need not coincide with a tick.

    Adds ``n_returns`` and ``future_volatility`` to ``query_points``, which must have ``product_id``
    and a non-null ``ts``. The points are unioned and sorted with the ticks, which avoids a range
    join between each point and the individual ticks in its horizon.
    """
    window = config.window_size * SECOND
    horizon = config.prediction_horizon * SECOND
    is_tick = "moment IS NULL"
    query_rows = query_points.select(
        "product_id",
        "ts",
        lit(0).alias("sequence_num"),
        F.hash(*query_points.columns).alias("tick_id"),
        struct(*query_points.columns).alias("moment"),
    )
    combined = (
        _select_quotes(ticks, "tick_id")
        .drop("bid_ask_spread", "order_book_imbalance")
        .unionByName(query_rows, allowMissingColumns=True)
    )

    def compute(rows: DataFrame, timeline: Timeline) -> DataFrame:
        marked = _mark_feature_rows(
            _with_returns(rows, timeline, is_tick), timeline, window
        )
        feature_and_query_rows = marked.where(f"is_feature_row OR NOT {is_tick}")
        return _with_target(feature_and_query_rows, timeline, horizon)

    rows_with_target = apply_over_timeline(
        combined,
        ["sequence_num", "tick_id"],
        compute,
        window,
        horizon,
        predecessor=is_tick,
    )
    return rows_with_target.where(f"NOT {is_tick}").select(
        "moment.*", "n_returns", TARGET
    )


def _select_quotes(ticks: DataFrame, id_column: str) -> DataFrame:
    bid, ask = col("best_bid"), col("best_ask")
    imbalance = book_imbalance(col("best_bid_quantity"), col("best_ask_quantity"))
    return ticks.select(
        id_column,
        "ts",
        "product_id",
        "sequence_num",
        midprice(bid, ask).alias("midprice"),
        relative_spread(bid, ask).alias("bid_ask_spread"),
        imbalance.alias("order_book_imbalance"),
    )


def _compute_per_product(
    ticks: DataFrame,
    id_column: str,
    compute: Callable[[DataFrame, Timeline], DataFrame],
    columns: tuple[str, ...],
    back: int = 0,
    ahead: int = 0,
) -> DataFrame:
    quotes = _select_quotes(ticks, id_column)
    rows = apply_over_timeline(
        quotes, ["sequence_num", id_column], compute, back, ahead, "true"
    )
    return rows.select(id_column, "ts", "product_id", "sequence_num", *columns)


def _with_returns(
    rows: DataFrame, timeline: Timeline, is_tick: str = "true"
) -> DataFrame:
    # Coalesce a missing midprice to 0 so the tick is not skipped and the next return is null.
    previous_midprice = Last("coalesce(midprice, 0D)").where(is_tick)
    returns = log_return(col("midprice"), col("previous_midprice"))
    return (
        timeline.before(rows, {"previous_midprice": previous_midprice})
        .withColumn("midprice_returns", returns)
        .drop("previous_midprice")
    )


def _mark_feature_rows(rows: DataFrame, timeline: Timeline, window: int) -> DataFrame:
    """Add ``is_feature_row``: true if the tick and an earlier one in its window have returns."""
    has_return = "midprice_returns IS NOT NULL"
    is_feature_row = expr(f"{has_return} AND micros - previous_return_time < {window}")
    return (
        timeline.before(rows, {"previous_return_time": Max("micros").where(has_return)})
        .withColumn("is_feature_row", is_feature_row)
        .drop("previous_return_time")
    )


def _with_trailing_features(
    rows: DataFrame, timeline: Timeline, window: int
) -> DataFrame:
    aggregates = {
        **_RETURN_MOMENTS,
        "n_midprices": Count("midprice"),
        "n_spreads": Count("bid_ask_spread"),
        "spread_sum": Sum("bid_ask_spread"),
        "n_ticks": Count("order_book_imbalance"),
        "imbalance_sum": Sum("order_book_imbalance"),
    }
    features = {
        "trade_intensity": f"n_midprices / {window / SECOND}D",
        "rolling_std_returns": _STDDEV_SQL,
        "rolling_mean_spread": "try_divide(spread_sum, n_spreads)",
        "rolling_mean_imbalance": "try_divide(imbalance_sum, n_ticks)",
    }
    window_stats = timeline.trailing(rows, window, aggregates)
    feature_rows = window_stats.where("midprice_returns IS NOT NULL AND moments.n >= 2")
    return with_sql(feature_rows, features).drop(*aggregates)


def _with_target(rows: DataFrame, timeline: Timeline, horizon: int) -> DataFrame:
    horizon_stats = timeline.leading(rows, horizon, _RETURN_MOMENTS)
    return with_sql(
        horizon_stats, {"n_returns": "moments.n", TARGET: _STDDEV_SQL}
    ).drop("moments")
