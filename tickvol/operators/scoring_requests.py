"""Validate the JSON bodies of scoring requests and derive model inputs from their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall, greatest, lit, struct, transform, when

from tickvol.frames import with_pushdown_barrier
from tickvol.functions.numeric import holds, parse_number
from tickvol.operators.payloads import with_json_object
from tickvol.schemas import SCORING_REQUEST_SCHEMA

# Requests have no order book data, so the spread is estimated as this fraction of the absolute
# mean return, with a lower bound.
SPREAD_PER_RETURN = 0.02
MIN_SPREAD = 0.0001
# Length of the window covered by a request's tick count ``n``.
COUNT_WINDOW_SECONDS = 60


def with_request_rows(requests: DataFrame) -> DataFrame:
    """Parse ``request_body`` into a typed ``rows`` array; null unless every element is valid."""

    def parse_row(element: Column) -> Column:
        return struct(
            *(
                parse_number(element[name]).alias(name)
                for name in ("ret_mean", "ret_std", "n")
            )
        )

    def is_valid(row: Column) -> Column:
        return (
            row["ret_mean"].isNotNull()
            & row["ret_std"].isNotNull()
            & holds(row["n"] % 1 == 0)
        )

    parsed = with_json_object(requests, "request_body", "body", SCORING_REQUEST_SCHEMA)
    return (
        with_pushdown_barrier(parsed, "rows", transform("body.rows", parse_row))
        .withColumn("rows", when(forall("rows", is_valid), col("rows")))
        .drop("body")
    )


def with_model_inputs(df: DataFrame) -> DataFrame:
    """Add the seven model inputs to rows that have ``ret_mean``, ``ret_std`` and ``n``."""
    spread = greatest(lit(MIN_SPREAD), SPREAD_PER_RETURN * F.abs("ret_mean"))
    return df.withColumns(
        {
            "midprice_returns": col("ret_mean"),
            "bid_ask_spread": spread,
            "trade_intensity": greatest(lit(0.0), col("n")) / COUNT_WINDOW_SECONDS,
            "order_book_imbalance": lit(0.0),
            "rolling_std_returns": col("ret_std"),
            "rolling_mean_spread": spread,
            "rolling_mean_imbalance": lit(0.0),
        }
    )
