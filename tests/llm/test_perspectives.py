"""Test rendering dialogues from each speaker's perspective. All turns are synthetic."""

from collections import Counter

import pyarrow as pa
import pytest

from martwright.llm.jobs import render_dialogue_perspectives
from martwright.llm.perspectives import rotate_perspectives
from tests.llm.corpora import stored, table, to_multiset


def turns(spark, rows):
    return table(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


def count_loss_span_texts(examples) -> Counter:
    """Count the texts covered by loss spans, per conversation and speaker."""
    return Counter(
        (example.conv_id, example.speaker, example.text[start:end])
        for example in examples
        for start, end in example.loss_spans
    )


def count_speaker_messages(rows) -> Counter:
    return Counter(
        (conv_id, role, f"{text or ''}<|im_end|>")
        for conv_id, _, role, text in set(rows)
        if role not in (None, "system")
    )


def test_each_of_three_speakers_is_the_assistant_once(spark):
    rows = [
        (1, 3, "cy\nx", "No."),
        (1, 0, "system", "Be brief."),
        (1, 1, "ada", "Tea? 😀"),
        (1, 4, "ada", None),
        (1, 2, "bo", "Yes."),
        (1, 2, None, "Psst"),
    ]
    examples = {
        row.speaker: row
        for row in rotate_perspectives(turns(spark, rows * 2)).collect()
    }
    assert examples["ada"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>assistant\nTea? 😀<|im_end|>\n"
        "<|im_start|>user\nPsst<|im_end|>\n"
        "<|im_start|>user name=bo\nYes.<|im_end|>\n"
        "<|im_start|>user name=cy%0Ax\nNo.<|im_end|>\n"
        "<|im_start|>assistant\n<|im_end|>\n"
    )
    assert examples["ada"].n_loss_chars == 26
    assert examples["bo"].messages == [
        (0, "system", None, False),
        (1, "user", "ada", False),
        (2, "user", None, False),
        (2, "assistant", None, True),
        (3, "user", "cy\nx", False),
        (4, "user", "ada", False),
    ]
    assert count_loss_span_texts(examples.values()) == count_speaker_messages(rows)


def test_segments_long_tied_and_unnumbered_conversations_without_dropping_turns(spark):
    rows = [(1, turn, f"speaker {turn % 3}", f"text {turn}") for turn in range(-5, 100)]
    rows += [
        (conv_id, None, "ada", f"tied {n}") for conv_id in (2, None) for n in range(300)
    ]
    rows += [(3, 0, "system", "Nobody speaks."), (4, 0, "bo", "long " * 200_000)]
    examples = rotate_perspectives(turns(spark, rows), segment_turns=10).collect()
    assert count_loss_span_texts(examples) == count_speaker_messages(rows)
    assert max(len(example.messages) for example in examples) <= 40
    assert {example.segment for example in examples if example.conv_id == 1} == set(
        range(11)
    )


def test_job_emits_one_loss_span_per_speaker_turn_without_python_udfs(
    spark, sample, capsys
):
    examples_df = render_dialogue_perspectives(spark, sample)
    rows = stored(sample, "conversations", "conv_id", "turn", "role", "text")
    assert count_loss_span_texts(examples_df.collect()) == count_speaker_messages(rows)
    examples_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan


def test_duplicate_rows_do_not_change_examples(spark):
    rows = [(1, 0, "system", "Be brief.")]
    rows += [(1, turn, ("ada", "bo")[turn % 2], f"text {turn}") for turn in range(1, 8)]
    expected = to_multiset(rotate_perspectives(turns(spark, rows)))
    actual = to_multiset(rotate_perspectives(turns(spark, rows + [rows[3]] * 1000)))
    assert len(actual) == 2
    assert actual == expected


def test_tied_turns_are_segmented_in_order(spark):
    rows = [(1, 0, "ada", f"tied {n:02}") for n in range(50)]
    examples = sorted(
        rotate_perspectives(turns(spark, rows), segment_turns=5).collect()
    )
    assert max(len(example.messages) for example in examples) <= 10
    assert "".join(example.text for example in examples) == "".join(
        f"<|im_start|>assistant\n{text}<|im_end|>\n" for *_, text in rows
    )


def reassemble_examples(segments_df) -> dict:
    """Concatenate segment text, messages and loss spans per conversation and speaker."""
    examples = {}
    for row in sorted(segments_df.collect(), key=lambda row: row.segment or 0):
        text, messages, spans = examples.get((row.conv_id, row.speaker), ("", [], []))
        shifted_spans = [
            (len(text) + start, len(text) + end) for start, end in row.loss_spans
        ]
        merged = (text + row.text, messages + row.messages, spans + shifted_spans)
        examples[row.conv_id, row.speaker] = merged
    return examples


@pytest.mark.parametrize("segment_turns", [1, 4, 22])
def test_speaker_segments_reassemble_into_full_dialogue(
    spark, configure, segment_turns
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    dialogue = [
        (0, "system", "Be brief."),
        (1, "early bird", "Hi 😀"),
        (7, None, "Psst"),
    ]
    dialogue += [
        (turn, ("ada", "bo")[turn % 2], f"text {turn}") for turn in range(2, 20)
    ]
    dialogue += [(900, "late", None), (None, "bo", "Unnumbered")]
    rows = [(conv_id, *turn) for conv_id in (1, 1, 2, None) for turn in dialogue] + [
        (3, 0, "cy", "x")
    ]
    unsegmented = reassemble_examples(
        rotate_perspectives(turns(spark, rows), segment_turns=1000)
    )
    segments_df = rotate_perspectives(turns(spark, rows), segment_turns)
    assert reassemble_examples(segments_df) == unsegmented
    assert [turn for turn, *_ in unsegmented[1, "late"][1]] == [
        *range(8),
        *range(7, 20),
        900,
        None,
    ]
    for row in segments_df.collect():
        assert len(row.messages) <= segment_turns
        assert unsegmented[row.conv_id, row.speaker][0].startswith(
            row.text, row.text_start
        )


def test_turn_number_gaps_do_not_split_dialogue(spark):
    rows = [(1, 0, "ada", "Tea?"), (1, 1000, "bo", "Yes."), (1, 2000, "ada", "Good.")]
    examples_df = rotate_perspectives(turns(spark, rows)).selectExpr(
        "speaker", "messages.turn"
    )
    assert to_multiset(examples_df) == {
        ("ada", (0, 1000, 2000)): 1,
        ("bo", (0, 1000, 2000)): 1,
    }
