"""All chat turns in these tests are synthetic, including those that imitate control strings."""

import hashlib
import random
from dataclasses import replace
from itertools import groupby

import pytest

from seamark.llm.chat import (
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    Role,
    validate_conversations,
    format_turns,
    unescape,
)
from seamark.llm.queries import round_trip_chat
from tests.llm.corpus import assert_clashing_columns_preserved, with_clashing_columns
from tests.support.tables import create_df, to_dicts, to_sorted_tuples

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}


def collect_conversation_segments(formatted_df):
    rows = sorted(
        to_dicts(formatted_df), key=lambda row: (str(row["conv_id"]), row["position"])
    )
    conversations = groupby(rows, lambda row: row["conv_id"])
    return {
        conv_id: [segment for row in conv_rows for segment in row["segments"]]
        for conv_id, conv_rows in conversations
    }


def test_round_trip_preserves_turns_and_loss_mask_covers_only_assistant_text(strained):
    rng = random.Random(11)
    fragments = [
        *INSTRUCTION_TEMPLATE.controls,
        "\\",
        "<",
        "[",
        "/s>",
        "INST]",
        "\n",
        "é\U0001f600",
        " ",
        "$1",
    ]
    roles = ["user", "assistant", "system", "[TEXT]\\", ""]
    conv_ids = [0] * 150 + [rng.randrange(1, 60) for _ in range(300)]
    rows = [
        (conv_id, turn, rng.choice(roles), "".join(rng.choices(fragments, k=turn % 9)))
        for turn, conv_id in enumerate(conv_ids)
    ]
    conversations = collect_conversation_segments(
        format_turns(create_df(strained, TURNS_SCHEMA, rng.sample(rows, len(rows))))
    )
    assert conversations.keys() == set(conv_ids)
    for conv_id, segments in conversations.items():
        turns = [
            (role, text)
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        formatted = "".join(segment["text"] for segment in segments)
        assert (
            list(INSTRUCTION_TEMPLATE.parse(formatted)) == turns
            and formatted.rfind("<s>") == 0
        )
        loss_texts = [
            unescape(segment["text"]) for segment in segments if segment["loss"]
        ]
        assert loss_texts == [text for role, text in turns if role == "assistant"]


def test_validation_reports_first_error(spark):
    expected_errors = {
        "ua": None,
        "suaua": None,
        "uau": "unfinished",
        "au": "out_of_order",
        "uua": "out_of_order",
    }
    expected_errors |= {"uasua": "out_of_order", "uta": "unknown_role"}
    rows = [
        (conv_id, turn, ROLES[role], "x")
        for conv_id, roles in enumerate(expected_errors)
        for turn, role in enumerate(roles)
    ]
    expected = [
        (conv_id, len(roles), error is None, error)
        for conv_id, (roles, error) in enumerate(expected_errors.items())
    ]
    assert (
        to_sorted_tuples(
            validate_conversations(format_turns(create_df(spark, TURNS_SCHEMA, rows)))
        )
        == expected
    )


def test_supports_custom_template(spark):
    roles = {
        "q": Role("<q>", "<end>", ("a",)),
        "a": Role("<a>", "<end>", (), learn_text=True, learn_closing=True),
    }
    template = ChatTemplate("<go>", roles, ("q",), ("a",))
    formatted_df = format_turns(
        create_df(spark, TURNS_SCHEMA, [(1, 0, "q", "<a>?"), (1, 1, "a", "no")]),
        template,
    )
    segments = [
        tuple(segment.values())
        for segment in collect_conversation_segments(formatted_df)[1]
    ]
    assert segments == [
        ("<go><q>", False),
        ("<\\a>?", False),
        ("<end>", False),
        ("<a>", False),
        ("no", True),
        ("<end>", True),
    ]
    with pytest.raises(ValueError, match="overlap"):
        replace(template, begin="end>!")


def test_edge_case_rows_round_trip_in_deterministic_order(spark):
    long_text = "</s>" * 100_000
    rows = [
        (None, None, "user", "last"),
        *[(None, 1, "assistant", long_text)] * 2,
        (None, 1, None, None),
    ]
    turns = with_clashing_columns(create_df(spark, TURNS_SCHEMA, rows))
    assert_clashing_columns_preserved(to_dicts(format_turns(turns)))
    (result,) = to_dicts(round_trip_chat(turns))
    expected_transcript = (
        f"\n\nassistant\n{long_text}\nassistant\n{long_text}\nuser\nlast\n"
    )
    assert (result["conv_id"], result["n_turns"], result["loss_chars"]) == (
        None,
        4,
        2 * len(long_text),
    )
    assert (
        result["turns_sha256"]
        == hashlib.sha256(expected_transcript.encode()).hexdigest()
    )
    assert result["loss_sha256"] == hashlib.sha256(2 * long_text.encode()).hexdigest()


def test_empty_input_returns_no_rows(spark):
    assert to_dicts(round_trip_chat(create_df(spark, TURNS_SCHEMA, []))) == []
