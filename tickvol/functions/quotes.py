"""Market microstructure formulas for a single top-of-book quote."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import log, try_divide, when

from tickvol.functions.numeric import finite_or_null


def midprice(bid: Column, ask: Column) -> Column:
    """Return the mean of the bid and ask, or null if either is missing."""
    return finite_or_null((bid + ask) / 2)


def relative_spread(bid: Column, ask: Column) -> Column:
    """Return the spread as a fraction of a positive midprice; negative for crossed quotes."""
    mid = midprice(bid, ask)
    return when(mid > 0, try_divide(ask - bid, mid))


def book_imbalance(bid_quantity: Column, ask_quantity: Column) -> Column:
    """Return the imbalance from -1 (asks only) to 1 (bids only); 0 if depth is zero or missing."""
    depth = finite_or_null(bid_quantity + ask_quantity)
    return when(depth > 0, try_divide(bid_quantity - ask_quantity, depth)).otherwise(
        0.0
    )


def log_return(price: Column, prev_price: Column) -> Column:
    """Return the natural log of the price ratio, or null unless both prices are positive."""
    return when((price > 0) & (prev_price > 0), log(try_divide(price, prev_price)))
