import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text
from tickvol.frames import create_local_df
from tickvol.llm.chat import WindowBudget, build_chat_windows
from tickvol.llm.chat_template import Template

TEMPLATE = Template()
TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_TEXTS = st.lists(st.sampled_from([*TEMPLATE.controls, *"\\<|>/s\n["])).map(
    "".join
)


def make_synthetic_turns() -> list[tuple]:
    """Generate conversations: a long one with sparse turn numbers, a short one, and edge cases."""
    rng = random.Random(9)
    roles = ["assistant", "user"]
    rows = [(1, -700, "system", "Be brief.")]
    rows += [
        (1, 97 * n, roles[n % 2], random_text(rng, rng.randint(0, 12)))
        for n in range(1, 300)
    ]
    rows += [(2, n, roles[n % 2], "</s>[INST] <|end|> \\") for n in (1, 2)]
    rows += [
        (3, 0, "system", random_text(rng, 200)),
        (3, 1, "assistant", random_text(rng, 50_000)),
    ]
    rows += [(4, n // 3, roles[n % 2], text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(4, None, None, "last"), (4, 1, "system", "late"), (5, 0, "system", None)]
    return (
        rows
        + [(None, 0, "<|end|>\n", "no id")] * 2
        + [(6, 0, "assistant", " " * 3_000_000)]
    )


@given(st.lists(st.tuples(ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS)))
def test_escaping_prevents_control_token_injection(turns):
    escaped = [TEMPLATE.escape(part) for turn in turns for part in turn]
    assert not any(control in part for control in TEMPLATE.controls for part in escaped)
    parts = (
        TEMPLATE.header(role) + TEMPLATE.escape(text) + TEMPLATE.end
        for role, text in turns
    )
    assert TEMPLATE.parse("".join(parts)) == turns


@pytest.mark.parametrize(
    "budget",
    [WindowBudget(150, 2, 16), WindowBudget(60, 0, 1024), WindowBudget(400, 5, 6)],
)
def test_windows_fill_budget_repeat_context_and_have_one_loss_span_per_response(
    spark, vocabulary, tokenizer, budget
):
    def count_tokens(turns: list[tuple[str, str]]) -> int:
        parts = [TEMPLATE.escape(part) for turn in turns for part in turn]
        n_blank_tokens = sum(len(part) for part in parts if not part.strip(" "))
        encoded_parts = (
            tokenizer.encode_ordinary(part) for part in parts if part.strip(" ")
        )
        return 3 * len(turns) + n_blank_tokens + sum(map(len, encoded_parts))

    rows = make_synthetic_turns()
    conversations = defaultdict(list)
    sorted_turns = sorted(
        (t is None, t or 0, role or "", text or "", c or 0) for c, t, role, text in rows
    )
    for *_, role, text, conv_id in sorted_turns:
        conversations[conv_id or None].append((role, text))
    df = corpus.with_conflicting_columns(
        create_local_df(spark, rows, TURN_SCHEMA), "position", "chapter", "count"
    )
    windows = build_chat_windows(df.repartition(3), vocabulary, budget)
    next_turn = defaultdict(int)

    for window in sorted(windows.collect(), key=lambda window: window.first_turn):
        turns, first = conversations[window.conv_id], next_turn[window.conv_id]
        end = next_turn[window.conv_id] = first + window.n_new
        pinned = turns[: bool(first) and turns[0][0] == "system"]
        context_start = first - (window.n_repeated - len(pinned))
        window_turns = pinned + turns[context_start:end]
        assert (window.first_turn, TEMPLATE.parse(window.text)) == (first, window_turns)
        assert window.n_tokens == count_tokens(window_turns)
        assert window.over_budget == (window.n_tokens > budget.max_tokens)
        assert end - context_start == 1 or not window.over_budget

        min_start = max(len(pinned), first - budget.history_turns)
        assert context_start >= min_start
        assert (
            context_start == min_start
            or count_tokens(pinned + turns[context_start - 1 : first + 1])
            > budget.max_tokens
        )
        if end < len(turns) and end % budget.chapter_turns:
            assert count_tokens([*window_turns, turns[end]]) > budget.max_tokens
        loss_texts = [
            TEMPLATE.unescape(window.text[start:stop])
            for start, stop in window.loss_spans
        ]
        assert loss_texts == [
            text for role, text in turns[first:end] if role == "assistant"
        ]
    assert next_turn == {
        conv_id: len(turns) for conv_id, turns in conversations.items()
    }


def test_empty_input_returns_no_windows(spark, vocabulary):
    assert build_chat_windows(
        create_local_df(spark, [], TURN_SCHEMA), vocabulary
    ).isEmpty()


def test_rejects_invalid_settings():
    with pytest.raises(ValueError):
        WindowBudget(history_turns=4, chapter_turns=4)
    with pytest.raises(ValueError):
        Template(end="\n")
