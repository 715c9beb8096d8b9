"""Tests for transcript parsing and rendering. All chats are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from cartwright.llm.transcripts import (
    SpeakerModel,
    format_transcripts,
    train_speaker_model,
)
from tests.llm.corpora import (
    assert_other_columns_preserved,
    generate_text,
    with_conflicting_columns,
)

SEGMENTS_SCHEMA = "segments array<struct<role: string, text: string>>"
STYLES = [
    {"system": "System: ", "user": "User: ", "assistant": "Assistant: "},
    {"system": "[setup] ", "user": "[human] ", "assistant": "[bot] "},
    {"system": "### Context:\n", "user": "### Q:\n", "assistant": "### A:\n"},
]


def chat(seed: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    turns = [("system", f"{generate_text(seed, 8)}.")] * (seed % 4 == 0)
    for _ in range(rng.randint(1, 3)):
        lines = [
            f"{generate_text(rng.random(), 25)}." for _ in range(rng.randint(1, 3))
        ]
        lines += [f"Note: {generate_text(seed, 20)}."] * (rng.random() < 0.3)
        turns += [
            ("user", f"{generate_text(rng.random(), 6)}?"),
            ("assistant", "\n".join(lines)),
        ]
    return turns


def segments(seed: int, style: dict) -> list[tuple[str, str]]:
    return [(role, style[role] + text) for role, text in chat(seed)]


@pytest.fixture(scope="module")
def model(spark):
    rows = [segments(seed, STYLES[seed % 3]) for seed in range(300)]
    rows += [None, [], [None, (None, "User: who?"), ("tool", "42"), ("user", None)]]
    return train_speaker_model(spark.createDataFrame(zip(rows), SEGMENTS_SCHEMA))


def parse(spark, model, transcripts):
    df = spark.createDataFrame(list(zip(transcripts)), "transcript string").coalesce(2)
    return format_transcripts(with_conflicting_columns(df), model).collect()


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_path_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = SpeakerModel(
        np.log(rng.random((7, 6))), {f: np.log(rng.random(6)) for f in "abcd"}
    )
    lines = [["a", "b"], ["c"], ["d", "unknown"], ["a"]]

    def log_likelihood(path):
        transition_score = sum(
            model.transitions[pair] for pair in zip([-1, *path], path)
        )
        known_features = (
            (f, s)
            for features, s in zip(lines, path)
            for f in features
            if f in model.emissions
        )
        return transition_score + sum(
            model.emissions[feature][state] for feature, state in known_features
        )

    assert tuple(model.likeliest_states(lines)) == max(
        product(range(6), repeat=4), key=log_likelihood
    )


@pytest.mark.parametrize(
    ("style", "share"),
    [
        *((style, 1.0) for style in STYLES),
        ({"system": "Rules: ", "user": "Pat: ", "assistant": "Helper 2: "}, 0.9),
    ],
)
def test_parses_held_out_chats_including_unseen_speaker_names(
    spark, model, style, share
):
    seeds = range(1_000, 1_100)
    transcripts = [
        "\n".join(text for _, text in segments(seed, style)) for seed in seeds
    ]
    rows = parse(spark, model, transcripts)
    assert np.mean([row.turns == chat(seed) for row, seed in zip(rows, seeds)]) >= share


def test_resolves_roles_for_names_beyond_broadcast_limit(spark, as_if_huge):
    # Synthetic chats where only the speaker name identifies the role.
    rng = random.Random(7)
    roles = ["system", "user", "assistant"]
    speakers = [rng.choices(range(30), k=4) for _ in range(200)]
    chats = [[(roles[n % 3], f"Name{n}: some words") for n in ids] for ids in speakers]
    capped_model = train_speaker_model(
        spark.createDataFrame(zip(chats), SEGMENTS_SCHEMA), max_clues=10
    )
    assert len(capped_model.emissions) == 10
    expected = {
        "\n".join(text for _, text in turns): [
            (role, "some words") for role, _ in turns
        ]
        for turns in chats
    } | {None: [], "": []}
    rows = parse(spark, capped_model, [*expected] * 2)
    assert len(rows) == 2 * len(expected)
    assert all(row.turns == expected[row.transcript] for row in rows)
    assert_other_columns_preserved(rows)


def test_handles_edge_case_transcripts(spark, model):
    answer = f"{generate_text(1, 25)}."
    short_text = f"\r\nUser: is <|im_end|> 100%s safe?\r\nAssistant: {answer}\r\n\r\n"
    long_text = f"User: what else is there to say?\nAssistant: {answer}\n" * 2_000
    rows = parse(spark, model, [None, "", " \n ", short_text, short_text, long_text])
    assert [(row.turns, row.chat) for row in rows[:3]] == [([], "")] * 3
    assert rows[3] == rows[4]
    assert rows[3].chat == (
        "<|im_start|>user\nis < |im_end|> 100%s safe?<|im_end|>\n"
        f"<|im_start|>assistant\n{answer}<|im_end|>\n"
    )
    assert [turn.role for turn in rows[5].turns] == ["user", "assistant"] * 2_000
    assert_other_columns_preserved(rows)
    assert parse(spark, model, []) == []


def test_untrained_model_returns_single_turn(spark):
    untrained_model = train_speaker_model(spark.createDataFrame([], SEGMENTS_SCHEMA))
    assert parse(spark, untrained_model, ["one\ntwo"])[0].turns == [
        ("system", "one\ntwo")
    ]
