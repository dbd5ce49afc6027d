"""Tests for preference pair formatting. All chat turns are synthetic."""

import random
from os.path import commonprefix

import pytest

from tasklane.llm.preferences import (
    SIDES,
    ChatTemplate,
    format_paired_turns,
    format_preferences,
)
from tests.llm.corpus import table, collect_sorted_tuples, with_conflicting_columns

SHORT_TEMPLATE = ChatTemplate(opening="<", separator=":", closing=">")


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "conv_id long, turn long, role string, text string")
    )


def test_shared_turns_are_rendered_once_as_prompt(spark):
    prompt = [(1, 0, "system", "Be brief."), (1, 1, "user", "2 + 2?")]
    chosen, rejected = (
        make_turns_df(spark, [*prompt, (1, 2, "assistant", answer)])
        for answer in ("4", "5 😀")
    )
    assert format_preferences(chosen, rejected).first().asDict(recursive=True) == {
        "conv_id": 1,
        "part": 0,
        "n_prompt_turns": 2,
        "prompt": "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\n2 + 2?<|im_end|>\n",
        "chosen": "<|im_start|>assistant\n4<|im_end|>\n",
        "chosen_mask": [{"start": 22, "end": 34}],
        "rejected": "<|im_start|>assistant\n5 😀<|im_end|>\n",
        "rejected_mask": [{"start": 22, "end": 36}],
        "has_markup": False,
    }


@pytest.mark.parametrize("turns_per_part", [1024, 3])
def test_prompt_and_completions_reconstruct_conversations(spark, turns_per_part):
    rng = random.Random(0)

    def generate_turns(max_turns):
        roles = ["user", "assistant"]
        texts = ["", "é", "a b"]
        return [
            (rng.choice(roles), rng.choice(texts))
            for _ in range(rng.randint(1, max_turns))
        ]

    def render(conversation):
        return "".join(f"<{role}:{text}>" for role, text in conversation)

    shared_contexts = [
        (generate_turns(8)[1:], generate_turns(8)[1:]) for _ in range(80)
    ]
    pairs = [
        [prefix + generate_turns(2) + suffix for _ in SIDES]
        for prefix, suffix in shared_contexts
    ]
    chosen, rejected = (
        make_turns_df(
            spark,
            [
                (n, t, *turn)
                for n, chat in enumerate(side)
                for t, turn in enumerate(chat)
            ],
        )
        for side in zip(*pairs)
    )
    result = (
        format_preferences(chosen, rejected, SHORT_TEMPLATE, turns_per_part)
        .orderBy("part")
        .collect()
    )
    for conv_id, pair in enumerate(pairs):
        parts, prompt_turns = [
            row for row in result if row.conv_id == conv_id
        ], commonprefix(pair)
        assert "".join(part.prompt for part in parts) == render(prompt_turns)
        assert sum(part.n_prompt_turns for part in parts) == len(prompt_turns)
        for side, conversation in zip(SIDES, pair):
            completion_turns = conversation[len(prompt_turns) :]
            assert "".join(part[side] for part in parts) == render(completion_turns)
            masked = [
                part[side][start:end]
                for part in parts
                for start, end in part[f"{side}_mask"]
            ]
            assert masked == [
                f"{text}>" for role, text in completion_turns if role == "assistant"
            ]


def test_edge_case_rows(spark):
    long_text = "long " * 100_000
    shared_turns = [
        (1, 0, None, None),
        (2, 0, "user", long_text),
        (None, 0, "user", "lost"),
    ]
    chosen = [
        *shared_turns,
        *shared_turns,
        (1, None, "user", "z"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
    ]
    rejected = [*shared_turns, (3, 0, "assistant", "a > b")]
    result = format_preferences(
        make_turns_df(spark, chosen), make_turns_df(spark, rejected), SHORT_TEMPLATE
    )
    assert collect_sorted_tuples(result) == [
        (1, 0, 1, "<unknown:>", "<user:a><user:b><user:z>", [], "", [], False),
        (2, 0, 1, f"<user:{long_text}>", "", [], "", [], False),
        (3, 0, 0, "", "", [], "<assistant:a > b>", [(11, 17)], True),
    ]


def test_formats_both_sides_from_single_table(spark):
    rows = [(1, side, 0, "user", "hi") for side in SIDES]
    rows += [(1, side, 1, "assistant", side) for side in (*SIDES, "draft", None)]
    rows += [(2, None, 0, "user", "lost")]
    paired_turns = table(
        spark, rows, "conv_id long, side string, turn long, role string, text string"
    )
    assert collect_sorted_tuples(format_paired_turns(paired_turns, SHORT_TEMPLATE)) == [
        (1, 0, 1, "<user:hi>", "<assistant:chosen>", [(11, 18)])
        + ("<assistant:rejected>", [(11, 20)], False)
    ]


def test_empty_inputs(spark):
    assert (
        collect_sorted_tuples(
            format_preferences(make_turns_df(spark, []), make_turns_df(spark, []))
        )
        == []
    )
