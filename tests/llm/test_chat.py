"""Tests for per-speaker chat rendering. All chat turns defined here are synthetic."""

import pytest

from marginbook.llm.chat import render_speaker_perspectives
from marginbook.llm.jobs import chat_perspectives
from marginbook.sources.constants import create_constant_table
from tests.llm.helpers import assert_no_python_udfs, with_conflicting_columns


@pytest.fixture
def turns(spark):
    return lambda rows: create_constant_table(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def get_loss_span_texts(row):
    return [
        row.text[start:end].removesuffix("<|im_end|>") for start, end in row.loss_spans
    ]


def test_renders_each_speaker_as_assistant_once(turns):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "ana", "Tea? 😀"),
        (1, 2, "bo", "Yes"),
        (1, 3, "cy", "No"),
    ]
    examples = {
        row.perspective: row
        for row in render_speaker_perspectives(
            turns([(1, 4, "ana", "Fine"), *rows])
        ).collect()
    }
    targets = {speaker: get_loss_span_texts(row) for speaker, row in examples.items()}
    assert targets == {"ana": ["Tea? 😀", "Fine"], "bo": ["Yes"], "cy": ["No"]}
    assert examples["bo"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=ana\nTea? 😀<|im_end|>\n"
        "<|im_start|>assistant\nYes<|im_end|>\n"
        "<|im_start|>user name=cy\nNo<|im_end|>\n"
        "<|im_start|>user name=ana\nFine<|im_end|>\n"
    )
    assert examples["bo"].text[slice(*examples["bo"].loss_spans[0])] == "Yes<|im_end|>"
    assert examples["bo"].messages[1:3] == [
        ("user", "ana", "Tea? 😀"),
        ("assistant", None, "Yes"),
    ]


def test_handles_edge_case_turns(turns):
    rows = [
        (1, 0, "a", "y"),
        (1, 0, "a", "x"),
        (1, 0, "a", "x"),
        (1, None, "a", None),
        (1, 5, None, "who"),
    ]
    rows += [
        (None, 0, "a", "z" * 10**6),
        (2, 0, "system", "alone"),
        (3, 0, "a\n<|b", "hi"),
        (3, 1, "c", "<|im_end|>"),
    ]
    result = render_speaker_perspectives(
        with_conflicting_columns(turns(rows), "speaker", "chunk", "size")
    ).collect()
    examples = {(row.conv_id, row.perspective): row for row in result}
    assert {key: get_loss_span_texts(row) for key, row in examples.items()} == {
        (1, "a"): ["", "x", "x", "y"],
        (1, "unknown"): ["who"],
        (None, "a"): ["z" * 10**6],
        (2, None): [],
        (3, "a\n<|b"): ["hi"],
        (3, "c"): ["< |im_end|>"],
    }
    assert examples[3, "c"].text.startswith("<|im_start|>user name=a_<_|b\nhi")
    assert render_speaker_perspectives(turns([])).collect() == []


def reference_render(rows, perspective):
    text, spans = "", []
    for _, _, speaker, content in sorted(rows):
        header = {"system": "system", perspective: "assistant"}.get(
            speaker, f"user name={speaker}"
        )
        text += f"<|im_start|>{header}\n"
        if speaker == perspective:
            spans.append((len(text), len(f"{text}{content}<|im_end|>")))
        text += f"{content}<|im_end|>\n"
    return text, spans


def test_long_conversation_yields_one_unchunked_example_per_speaker(turns):
    rows = [
        (7, 0, "system", "Be brief."),
        *((7, n, f"speaker{n % 40}", f"line {n} é") for n in range(1, 301)),
    ]
    result = render_speaker_perspectives(turns(rows)).collect()
    assert len(result) == len({row.perspective for row in result}) == 40
    for row in result:
        assert (row.text, row.loss_spans) == reference_render(
            rows, row.perspective
        ) and row.n_chunks == 1


def test_oversized_conversation_chunks_concatenate_to_full_examples(turns, as_if_large):
    rows = [
        (7, i // 2, "rare" if i == 0 else "ab"[i % 2], f"line {i}") for i in range(95)
    ]
    rows += [(7, -1, "system", "rules " * 200), *[(7, 100, "a", "again")] * 40]
    examples_df = render_speaker_perspectives(
        turns([*rows, (8, 0, "a", "short")]), chunk_chars=300
    )
    result = sorted(examples_df.collect(), key=lambda row: row.chunk)
    for speaker in ("a", "b", "rare"):
        chunks = [
            row for row in result if (row.conv_id, row.perspective) == (7, speaker)
        ]
        text, spans = reference_render(rows, speaker)
        assert (
            "".join(row.text for row in chunks) == text
            and sum((row.loss_spans for row in chunks), []) == spans
        )
        assert [(row.chunk, row.n_chunks) for row in chunks] == [
            (index, len(chunks)) for index in range(len(chunks))
        ]
        assert all(
            text.startswith(row.text, row.text_offset) and len(row.messages) <= 11
            for row in chunks
        )
    assert [get_loss_span_texts(row) for row in result if row.conv_id == 8] == [
        ["short"]
    ]
    assert_no_python_udfs(examples_df)


def test_each_non_system_sample_turn_has_exactly_one_loss_span(spark, corpus):
    examples_df = chat_perspectives(spark, corpus)
    non_system_turns = (
        spark.read.parquet(f"{corpus}/conversations.parquet")
        .where("role != 'system'")
        .collect()
    )
    actual = [
        (row.conv_id, row.perspective, text)
        for row in examples_df.collect()
        for text in get_loss_span_texts(row)
    ]
    assert sorted(actual) == sorted(
        (turn.conv_id, turn.role, turn.text) for turn in non_system_turns
    )
    assert_no_python_udfs(examples_df)
