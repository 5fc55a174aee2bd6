"""SQL builders for running aggregates that can be merged across consecutive chunks of rows."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum
from typing import Self


class Frame(Enum):
    """Window frame of a running aggregate."""

    THROUGH_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    BEFORE_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    # Excludes rows tied with the current row on the first order column, which must be an integer.
    BEFORE_TIES = "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    # Includes rows tied with the current row on all order columns.
    THROUGH_TIES = "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


@dataclass(frozen=True)
class Over:
    """Window specification that builds running and whole-partition ``OVER`` clauses."""

    keys: Sequence[str]
    order: Sequence[str]
    frame: Frame

    @property
    def so_far(self) -> str:
        return self._clause(self.frame.value)

    @property
    def whole(self) -> str:
        return self._clause("ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING")

    def _clause(self, frame: str) -> str:
        order_by = self.order[:1] if self.frame is Frame.BEFORE_TIES else self.order
        return f"OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {', '.join(order_by)} {frame})"


class Aggregate(ABC):
    """Base class for mergeable aggregates of the SQL expression ``value``. Nulls are ignored."""

    def __init__(self, value: str) -> None:
        self.value = value

    def where(self, condition: str) -> Self:
        """Return a copy of this aggregate restricted to rows matching ``condition``."""
        return type(self)(f"if({condition}, {self.value}, NULL)")

    @abstractmethod
    def summary(self, order_by: Sequence[str]) -> str:
        """Return SQL for the partial aggregate of one chunk, for use with ``groupBy``."""

    def over(self, window: Over) -> str:
        """Return SQL that aggregates the rows in a window."""
        return f"{self.summary(window.order)} {window.so_far}"

    def carry(self, partial_col: str, window: Over) -> str:
        """Return SQL that combines the per-chunk aggregates in ``partial_col`` over a window."""
        return type(self)(partial_col).over(window)

    @abstractmethod
    def merge(self, left: str, right: str) -> str:
        """Return SQL that merges the aggregate columns of consecutive chunks, ``left`` first."""


class Sum(Aggregate):
    """Running sum, or 0 if there are no non-null values."""

    def summary(self, order_by: Sequence[str]) -> str:
        return f"sum({self.value})"

    def over(self, window: Over) -> str:
        return f"coalesce({super().over(window)}, 0)"

    def merge(self, left: str, right: str) -> str:
        return f"{left} + {right}"


class GroupTotal(Aggregate):
    """Sum over the entire group, regardless of the window frame."""

    def summary(self, order_by: Sequence[str]) -> str:
        return f"sum({self.value})"

    def over(self, window: Over) -> str:
        return f"sum({self.value}) {window.whole}"

    def merge(self, left: str, right: str) -> str:
        return left


class Count(Aggregate):
    """Running count of non-null values."""

    def summary(self, order_by: Sequence[str]) -> str:
        return f"count({self.value})"

    def carry(self, partial_col: str, window: Over) -> str:
        return Sum(partial_col).over(window)

    def merge(self, left: str, right: str) -> str:
        return f"{left} + {right}"


class Max(Aggregate):
    """Running maximum."""

    def summary(self, order_by: Sequence[str]) -> str:
        return f"max({self.value})"

    def merge(self, left: str, right: str) -> str:
        return f"greatest({left}, {right})"


class Last(Aggregate):
    """Last non-null value in window order."""

    def summary(self, order_by: Sequence[str]) -> str:
        sort_key = f"if({self.value} IS NULL, NULL, struct({', '.join(order_by)}))"
        return f"max_by({self.value}, {sort_key})"

    def over(self, window: Over) -> str:
        return f"last({self.value}) IGNORE NULLS {window.so_far}"

    def merge(self, left: str, right: str) -> str:
        return f"coalesce({right}, {left})"


class Moments(Aggregate):
    """Struct of count ``n``, ``mean`` and population ``variance``; all 0 if there are no values.

    Chunks are merged with the pairwise update of Chan, Golub and LeVeque. The naive sum-of-squares
    formula would suffer catastrophic cancellation on the tiny, nearly equal returns of a
    low-volatility market.
    """

    _FUNCTIONS = ("count", "avg", "var_pop")

    def summary(self, order_by: Sequence[str]) -> str:
        return self._pack(*(f"{name}({self.value})" for name in self._FUNCTIONS))

    def over(self, window: Over) -> str:
        return self._pack(
            *(f"{name}({self.value}) {window.so_far}" for name in self._FUNCTIONS)
        )

    def carry(self, partial_col: str, window: Over) -> str:
        count = f"{partial_col}.n"
        mean = f"{partial_col}.mean"
        offset = f"({mean} - first(if({count} > 0, {mean}, NULL)) IGNORE NULLS {window.whole})"
        n = Sum(count).over(window)

        def weighted_avg(expr: str) -> str:
            return f"try_divide(sum({count} * ({expr})) {window.so_far}, {n})"

        mean_sq = weighted_avg(f"{partial_col}.variance + pow({offset}, 2)")
        return self._pack(
            n,
            weighted_avg(mean),
            f"greatest({mean_sq} - pow({weighted_avg(offset)}, 2), 0D)",
        )

    def merge(self, left: str, right: str) -> str:
        n = f"({left}.n + {right}.n)"
        delta = f"({right}.mean - {left}.mean)"
        left_weight = f"try_divide({left}.n, {n})"
        right_weight = f"try_divide({right}.n, {n})"
        within_var = (
            f"{left_weight} * {left}.variance + {right_weight} * {right}.variance"
        )
        between_var = f"{left_weight} * {right_weight} * {delta} * {delta}"
        return self._pack(
            n,
            f"{left}.mean + {right_weight} * {delta}",
            f"{within_var} + {between_var}",
        )

    @staticmethod
    def _pack(n: str, mean: str, variance: str) -> str:
        fields = f"'n', {n}, 'mean', coalesce({mean}, 0D), 'variance', coalesce({variance}, 0D)"
        return f"named_struct({fields})"
