"""Format conversations for training using a declarative chat template.

A finite-state machine validates turn order: its state is the previous turn's role, and the template defines the
allowed transitions and final states. Every turn is emitted as text segments with a loss flag. Special tokens inside
the text are escaped to prevent turn injection, and the escaping is lossless.

Each turn remains a separate row, so conversations of any length are formatted without collecting them into one row.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamark.llm.columns import unwrap_rows, wrap_rows
from seamark.operators.ordering import KeyOrder


class Role(NamedTuple):
    """A role's turn delimiters, allowed next roles and loss mask settings."""

    opening: str
    closing: str
    followed_by: tuple[str, ...]
    learn_text: bool = False
    learn_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Special tokens and role transitions. Unknown roles are rendered by name using the `other` delimiters."""

    begin: str
    roles: Mapping[str, Role]
    first_roles: tuple[str, ...]
    last_roles: tuple[str, ...]
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")

    def __post_init__(self):
        if any(len(token) < 2 or "\\" in token for token in self.controls):
            raise ValueError("a control string needs two characters and no backslash")
        if (
            len(
                {
                    self.begin,
                    self.other[0],
                    *(role.opening for role in self.roles.values()),
                }
            )
            < len(self.roles) + 2
        ):
            raise ValueError("each role needs an opening of its own")
        for left, right in product(self.controls, repeat=2):
            overlaps = any(
                right.startswith(left[offset:]) for offset in range(1, len(left))
            )
            if overlaps or (left != right and left in right):
                raise ValueError(f"the control strings {left!r} and {right!r} overlap")

    @property
    def controls(self) -> list[str]:
        """The template's distinct special tokens (control strings), sorted."""
        role_tokens = (
            token
            for role in self.roles.values()
            for token in (role.opening, role.closing)
        )
        return sorted({self.begin, *self.other, *role_tokens})

    def escape(self, text: Column) -> Column:
        """Insert a backslash after each backslash and after the first character of each special token."""
        token_pattern = "|".join(rf"\Q{token}\E" for token in self.controls)
        return F.regexp_replace(text, rf"(?s)(?=\\|{token_pattern})(.)", r"$1\\")

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield each turn's role and unescaped text from a formatted conversation or a sequence of complete turns."""
        roles_by_token = {role.opening: name for name, role in self.roles.items()}
        _, *parts = re.split(f"({'|'.join(map(re.escape, self.controls))})", formatted)
        name = ""
        for token, text in zip(parts[::2], map(unescape, parts[1::2]), strict=True):
            if token == self.other[0]:
                name = text
            elif token == self.other[1] or token in roles_by_token:
                yield roles_by_token.get(token, name), text


INSTRUCTION_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        "system": Role("<<SYS>>", "<</SYS>>", followed_by=("user",)),
        "user": Role("[INST]", "[/INST]", followed_by=("assistant",)),
        "assistant": Role("[ANSWER]", "</s>", followed_by=("user",), learn_text=True),
    },
    first_roles=("system", "user"),
    last_roles=("assistant",),
)


def unescape(text: str) -> str:
    """Undo `ChatTemplate.escape`."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_turns(
    turns_df: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Apply a chat template to rows of `conv_id`, `turn`, `role` and `text`, adding or replacing these columns:

    * `position`: the turn's 1-based index in its conversation;
    * `segments`: structs of `text` and a `loss` flag, which form the conversation when concatenated by position;
    * `problem`: `unknown_role`, `out_of_order`, `unfinished` if the last turn's role is not a final state, or null.

    Invalid rows are still formatted. A null text or role is treated as empty, and rows with a null `conv_id` form one
    conversation. Null turns sort last, ties are broken by role and then text, and duplicate rows are separate turns.
    """
    role = F.coalesce("role", F.lit(""))
    text = F.coalesce("text", F.lit(""))
    df = wrap_rows(
        turns_df,
        conv_id=F.col("conv_id"),
        is_late=F.isnull("turn"),
        turn=F.col("turn"),
        role=role,
        text=text,
    )
    order = KeyOrder(df, ["conv_id"], ["is_late", "turn", "role", "text"])
    df = order.scan(
        df,
        totals={"position": "1L"},
        before={"state": "role"},
        after={"next_role": "role"},
    )
    new_columns = {
        "position": F.col("position"),
        "segments": _build_segments(template),
        "problem": _turn_validation_error(template),
    }
    return unwrap_rows(df, new_columns)


def validate_conversations(formatted_df: DataFrame) -> DataFrame:
    """Aggregate the output of `format_turns` into `n_turns`, `is_valid` and `first_problem` per `conv_id`."""
    return formatted_df.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"),
        F.expr("count(problem) = 0 as is_valid"),
        F.expr("min_by(problem, if(problem is null, null, position)) as first_problem"),
    )


def _turn_validation_error(template: ChatTemplate) -> Column:
    role = F.col("role")
    previous_role = F.col("state")
    is_allowed = previous_role.isNull() & role.isin(*template.first_roles)
    for name, role_config in template.roles.items():
        is_allowed |= previous_role.eqNullSafe(name) & role.isin(
            *role_config.followed_by
        )
    return (
        F.when(~role.isin(*template.roles), "unknown_role")
        .when(~is_allowed, "out_of_order")
        .when(F.isnull("next_role") & ~role.isin(*template.last_roles), "unfinished")
    )


def _build_segments(template: ChatTemplate) -> Column:
    def build_segment(text: Column, loss: bool) -> Column:
        return F.struct(text.alias("text"), F.lit(loss).alias("loss"))

    def build_turn(opening: Column, role: Role) -> Column:
        bos = F.when(F.isnull("state"), template.begin).otherwise("")
        content = build_segment(template.escape(F.col("text")), role.learn_text)
        return F.array(
            build_segment(F.concat(bos, opening), False),
            content,
            build_segment(F.lit(role.closing), role.learn_closing),
        )

    name_prefix, name_suffix, closing = template.other
    fallback_opening = F.concat(
        F.lit(name_prefix), template.escape(F.col("role")), F.lit(name_suffix)
    )
    segments = build_turn(fallback_opening, Role(name_prefix, closing, followed_by=()))
    for name, role in template.roles.items():
        segments = F.when(
            F.col("role") == name, build_turn(F.lit(role.opening), role)
        ).otherwise(segments)
    return segments
