"""Split conversations at turn boundaries into training windows that fit a token budget.

Every window repeats the conversation's opening system turn and a few turns of history. Each turn
is new in exactly one window, and the loss mask covers only the text of new assistant turns.

Turns are ordered by ``turn`` (nulls last), then by role and text, and are not deduplicated. A null
role or text is treated as empty, and all rows with a null ``conv_id`` form one conversation.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    make_valid_utf8,
    row_number,
    shiftright,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickvol.llm.chat_template import Template
from tickvol.llm.vocabulary import Vocabulary

WINDOW_SCHEMA = (
    "conv_id long, first_turn long, n_repeated int, n_new int, n_tokens long, "
    "over_budget boolean, text string, loss_spans array<struct<start: long, end: long>>"
)

_BLOCK_BITS = 10
_CACHED_WORDS = 1 << 17
_WINDOWS_AT_ONCE = 1024


@dataclass(frozen=True)
class WindowBudget:
    """Window limits: up to ``max_tokens``, with up to ``history_turns`` of overlap if they fit.

    A new window also starts every ``chapter_turns`` turns, so that a very long conversation can be
    split across tasks. That window includes the system turn and history as usual.
    """

    max_tokens: int = 2048
    history_turns: int = 2
    chapter_turns: int = 1024

    def __post_init__(self) -> None:
        if self.max_tokens < 1 or not 0 <= self.history_turns < self.chapter_turns:
            raise ValueError(
                "max_tokens must be positive, and history_turns below chapter_turns"
            )


class _Turn(NamedTuple):
    position: int
    role: str
    escaped: str
    n_tokens: int


def build_chat_windows(
    turns_df: DataFrame,
    vocabulary: Vocabulary,
    budget: WindowBudget = WindowBudget(),
    template: Template = Template(),
) -> DataFrame:
    """Build windows matching ``WINDOW_SCHEMA`` from ``conv_id, turn, role, text`` rows.

    A window's ``text`` contains ``n_repeated`` context turns, then ``n_new`` turns starting at
    position ``first_turn``. ``loss_spans`` are half-open code point ranges in that text. Each
    template marker counts as one token. A turn that exceeds the budget together with the system
    turn is not truncated: it gets its own window, flagged ``over_budget``.
    """
    schema = StructType.fromDDL(WINDOW_SCHEMA)

    def render_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        build_turn = _make_token_counter(vocabulary, template)
        rows = (row for batch in batches for row in batch.to_pylist())
        windows = (
            {
                "conv_id": conv_id,
                **_render_window(context_turns, new_turns, budget, template),
            }
            for (conv_id, chapter), chapter_rows in groupby(
                rows, itemgetter("conv_id", "chapter")
            )
            for context_turns, new_turns in _spans(
                list(map(build_turn, chapter_rows)), chapter, budget
            )
        )
        for window_batch in batched(windows, _WINDOWS_AT_ONCE):
            yield pa.RecordBatch.from_pylist(window_batch, to_arrow_schema(schema))

    chapters_df = _assign_chapters(_with_turn_positions(turns_df), budget).repartition(
        "conv_id", "chapter"
    )
    sorted_df = chapters_df.sortWithinPartitions("conv_id", "chapter", "position")
    return sorted_df.mapInArrow(render_partition, schema)


def _with_turn_positions(turns_df: DataFrame) -> DataFrame:
    """Add each turn's ``position`` and its conversation's ``n_turns``, using per-block counts."""
    turn = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    normalized_df = turns_df.select(
        struct(col("conv_id").cast("long").alias("id")).alias("conv"),
        shiftright(turn, _BLOCK_BITS).alias("block"),
        turn.alias("turn"),
        *(
            make_valid_utf8(coalesce(name, lit(""))).alias(name)
            for name in ("role", "text")
        ),
    )
    conv_window = Window.partitionBy("conv")
    blocks_df = normalized_df.groupBy("conv", "block").count()
    blocks_df = blocks_df.withColumns(
        {
            "before": F.sum("count").over(conv_window.orderBy("block")) - col("count"),
            "n_turns": F.sum("count").over(conv_window),
        }
    )
    block_window = Window.partitionBy("conv", "block").orderBy("turn", "role", "text")
    numbered_df = normalized_df.withColumn("number", row_number().over(block_window))
    joined_df = numbered_df.join(blocks_df, ["conv", "block"])
    position = (col("before") + col("number") - 1).alias("position")
    return joined_df.select(
        col("conv.id").alias("conv_id"), position, "n_turns", "role", "text"
    )


def _assign_chapters(turns_df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign each turn to its chapter and replicate it to later ones that may need it as context."""
    chapter_size = budget.chapter_turns
    is_system = "position = 0 AND role = 'system'"
    last_position = f"IF({is_system}, n_turns - 1, least(position + {budget.history_turns}, n_turns - 1))"
    chapter = explode(
        expr(
            f"sequence(position DIV {chapter_size}, {last_position} DIV {chapter_size})"
        )
    )
    return turns_df.select(
        "conv_id", chapter.alias("chapter"), "position", "role", "text"
    )


def _make_token_counter(
    vocabulary: Vocabulary, template: Template
) -> Callable[[dict], _Turn]:
    """Return a function that converts a row to an escaped turn with its token count.

    Tokens are counted per word because tiktoken's splitter overflows on long runs of whitespace.
    """
    word_pattern = regex.compile(vocabulary.pattern)
    encoding = tiktoken.Encoding(
        "words", pat_str="(?s).+", mergeable_ranks=vocabulary.ranks, special_tokens={}
    )
    count_tokens = lru_cache(_CACHED_WORDS)(
        lambda text: len(encoding.encode_ordinary(text))
    )

    def build_turn(row: dict) -> _Turn:
        role = template.escape(row["role"])
        text = template.escape(row["text"])
        n_tokens = sum(
            map(count_tokens, word_pattern.findall(role) + word_pattern.findall(text))
        )
        return _Turn(
            row["position"], row["role"], text, n_tokens + len(template.markers)
        )

    return build_turn


def _spans(
    turns: list[_Turn], chapter: int, budget: WindowBudget
) -> Iterator[tuple[list[_Turn], list[_Turn]]]:
    """Yield each window's context and new turns, using binary search on token prefix sums."""
    prefix_sums = [0, *accumulate(turn.n_tokens for turn in turns)]
    has_system = turns[0].position == 0 and turns[0].role == "system"
    start = sum(turn.position < chapter * budget.chapter_turns for turn in turns)
    while start < len(turns):
        n_system = int(has_system and start > 0)
        available_tokens = budget.max_tokens - prefix_sums[n_system]
        min_history_start = max(n_system, start - budget.history_turns)
        history_start = bisect_left(
            prefix_sums,
            prefix_sums[start + 1] - available_tokens,
            min_history_start,
            start,
        )
        end = max(
            start + 1,
            bisect_right(prefix_sums, prefix_sums[history_start] + available_tokens)
            - 1,
        )
        yield turns[:n_system] + turns[history_start:start], turns[start:end]
        start = end


def _render_window(
    context_turns: list[_Turn],
    new_turns: list[_Turn],
    budget: WindowBudget,
    template: Template,
) -> dict:
    text, loss_spans = "", []
    for idx, turn in enumerate(context_turns + new_turns):
        text += template.header(turn.role)
        if idx >= len(context_turns) and turn.role == "assistant":
            loss_spans.append(
                {"start": len(text), "end": len(text) + len(turn.escaped)}
            )
        text += turn.escaped + template.end
    n_tokens = sum(turn.n_tokens for turn in context_turns + new_turns)
    return {
        "first_turn": new_turns[0].position,
        "n_repeated": len(context_turns),
        "n_new": len(new_turns),
        "n_tokens": n_tokens,
        "over_budget": n_tokens > budget.max_tokens,
        "text": text,
        "loss_spans": loss_spans,
    }
