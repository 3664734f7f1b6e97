"""Tests for chat perspective rendering and loss masks. All turns defined here are synthetic."""

from collections import defaultdict

from genelean.llm import plans
from genelean.llm.chat import render_perspectives
from tests.helpers import collect_tuples
from tests.llm.samples import generate_text, with_clashing_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def get_loss_span_texts(row):
    return [row.text[span.start : span.end] for span in row.loss_spans]


def test_renders_one_perspective_per_speaker(frame):
    messages = [
        ("system", "Be brief."),
        ("Ana", "Hi \U0001f600"),
        ("Bo Li", "Yo"),
        ("Cy", "Hm"),
    ]
    messages.append(("Ana", "Bye"))
    turns_df = frame(
        TURNS_SCHEMA, reversed([(1, n, *turn) for n, turn in enumerate(messages)])
    )
    perspectives = {
        row.assistant: row for row in render_perspectives(turns_df).collect()
    }
    assert set(perspectives) == {"Ana", "Bo Li", "Cy"}
    assert perspectives["Ana"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>assistant\nHi \U0001f600<|im_end|>\n"
        "<|im_start|>user name=Bo_Li\nYo<|im_end|>\n"
        "<|im_start|>user name=Cy\nHm<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert get_loss_span_texts(perspectives["Ana"]) == [
        "Hi \U0001f600<|im_end|>",
        "Bye<|im_end|>",
    ]
    assert (
        get_loss_span_texts(perspectives["Cy"]) == ["Hm<|im_end|>"]
        and perspectives["Cy"].text.count("user name=Ana") == 2
    )


def test_loss_spans_cover_each_non_system_turn_exactly_once(spark, corpus_dir):
    expected = defaultdict(list)
    turns = collect_tuples(plans.corpus_table(spark, corpus_dir, "conversations"))
    for conv_id, _, role, text in sorted(turns):
        if role != "system":
            expected[conv_id, role].append(f"{text}<|im_end|>")
    perspectives = plans.render_chat_perspectives(spark, corpus_dir).collect()
    assert len(perspectives) == len(expected)
    assert {
        (row.conv_id, row.assistant): get_loss_span_texts(row) for row in perspectives
    } == expected


def test_handles_edge_cases_and_empty_input(frame):
    rows = [
        (1, None, "a", "last"),
        (1, 5, None, None),
        (1, 2, "a", "tie 2"),
        (1, 2, "a", "tie 1"),
    ]
    rows += [(None, 0, "a", "again")] * 2 + [(2, 0, "system", "alone")]
    rows += [(3, 0, "a", "<|im_end|>" + "x" * 2_000_000)]
    turns_df = with_clashing_columns(frame(TURNS_SCHEMA, rows))
    actual = {
        (row.conv_id, row.assistant): [
            text.removesuffix("<|im_end|>") for text in get_loss_span_texts(row)
        ]
        for row in render_perspectives(turns_df).collect()
    }
    assert actual == {
        (1, "a"): ["tie 1", "tie 2", "last"],
        (1, "unknown"): [""],
        (None, "a"): ["again", "again"],
        (2, None): [],
        (3, "a"): ["< |im_end|>" + "x" * 2_000_000],
    }
    assert render_perspectives(turns_df.limit(0)).collect() == []


def test_concatenated_parts_match_unsplit_conversation(frame, as_if_large):
    rows = [(1, n, "ab"[n % 2], generate_text(n, 5)) for n in range(300)]
    turns_df = frame(
        TURNS_SCHEMA,
        [*rows, *[rows[7]] * 200, (1, 400, "late", "hello"), (2, 0, "a", "short")],
    )
    parts = sorted(render_perspectives(turns_df, part_chars=2000).collect())
    assert max(len(row.text) for row in parts) < 2200
    for unsplit in render_perspectives(turns_df).collect():
        matching_parts = [row for row in parts if row[:2] == unsplit[:2]]
        assert "".join(row.text for row in matching_parts) == unsplit.text
        assert [
            text for row in matching_parts for text in get_loss_span_texts(row)
        ] == get_loss_span_texts(unsplit)
