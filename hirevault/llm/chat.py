"""Format conversations as training text with a loss mask.

A ``ChatTemplate`` declares a finite-state machine over roles and the text that each turn emits. It
is compiled to SQL expressions, so only DataFrame and SQL functions are used.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Rows are ordered by
``turn`` (nulls last), with ties broken by role and text. A null role or text is treated as empty,
duplicate rows count as separate turns, and rows with a null ``conv_id`` form one conversation.
Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hirevault.functions.expressions import literal, sql_literals, aliased_columns

# Turn numbers per block. A long conversation is validated block by block in separate tasks.
BLOCK_TURNS = 1024
_ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """The allowed role transitions, turn format and loss mask for a conversation.

    ``transitions`` maps each state and allowed role to the next state; its first key is the initial
    state. A turn is rendered as ``turn_start``, the role, ``role_end``, the text and ``turn_end``.
    Text from ``loss_roles`` contributes to the loss, as does its ``turn_end`` if ``loss_on_end``
    is set.

    ``control_strings`` are escaped so they cannot appear in a text or role: a backslash is inserted
    after their first character, and existing backslashes are doubled.
    """

    transitions: Mapping[str, Mapping[str, str]]
    final_states: tuple[str, ...]
    turn_start: str
    role_end: str
    turn_end: str
    control_strings: tuple[str, ...]
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_end: bool = False

    def __post_init__(self):
        targets = {
            state
            for next_states in self.transitions.values()
            for state in next_states.values()
        }
        if unknown := (targets | set(self.final_states)) - set(self.transitions):
            raise ValueError(
                f"States without an entry in transitions: {sorted(unknown)}"
            )
        if any(
            len(control) < 2 or _ESCAPE in control for control in self.control_strings
        ):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )
        for marker in (self.turn_start, self.turn_end):
            if not any(control in marker for control in self.control_strings):
                raise ValueError(
                    f"Texts could forge {marker!r}, which holds no control string"
                )
        if len(self.role_end) != 1 or self.role_end == _ESCAPE:
            raise ValueError("role_end must be one character other than a backslash")


CHATML = ChatTemplate(
    transitions={
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    },
    final_states=("answered",),
    turn_start="<|im_start|>",
    role_end="\n",
    turn_end="<|im_end|>\n",
    control_strings=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
)


def emit_segments(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Render each turn as ``segments`` (header, text, end marker) with ``text`` and ``loss`` fields.

    This requires no shuffle, so it scales to conversations of any length.
    """
    escaped_role = _escape_text("role", template, also=template.role_end)
    header = f"concat({literal(template.turn_start)}, {escaped_role}, {literal(template.role_end)})"
    is_loss_role = _is_in("role", template.loss_roles)
    parts = (
        (header, "false"),
        (_escape_text("text", template), is_loss_role),
        (literal(template.turn_end), is_loss_role if template.loss_on_end else "false"),
    )
    segments = ", ".join(
        f"named_struct('text', {text}, 'loss', {loss})" for text, loss in parts
    )
    return _normalize_turns(turns).selectExpr(
        "conv_id", "turn", "role", f"array({segments}) AS segments"
    )


def validate_conversations(
    turns: DataFrame, template: ChatTemplate = CHATML, block_turns: int = BLOCK_TURNS
) -> DataFrame:
    """Validate each conversation's role sequence against the template's state machine.

    Returns ``conv_id``, ``n_turns``, ``first_invalid`` (the 0-based index of the first invalid
    turn, or null), ``valid``, and ``complete`` (valid and ending in a final state).

    Each block of turns is evaluated from every possible start state, so blocks can run in parallel.
    Only their results, a few numbers each, are then composed per conversation.
    """
    state_ids = {state: state_id for state_id, state in enumerate(template.transitions)}
    when_clauses = " ".join(
        f"WHEN run.state = {state_ids[state]} AND step.role = {literal(role)} THEN {state_ids[target]}"
        for state, targets in template.transitions.items()
        for role, target in targets.items()
    )
    next_state = f"CASE {when_clauses} END"
    outcomes = f"""transform(sequence(0, {len(state_ids) - 1}), state -> aggregate(
        steps,
        {_state_struct("state", "0L")},
        (run, step) -> {_state_struct(next_state, f"run.accepted + int({next_state} IS NOT NULL)")}))"""
    blocks = (
        _normalize_turns(turns)
        .groupBy(
            "conv_id",
            *aliased_columns(last="turn IS NULL", block=f"turn DIV {block_turns}"),
        )
        .agg(
            *aliased_columns(
                steps="sort_array(collect_list(struct(turn, role)))", n_turns="count(*)"
            )
        )
        .selectExpr(
            "conv_id", "n_turns", f"struct(last, block, {outcomes} AS outcomes) AS part"
        )
    )
    outcome = "part.outcomes[run.state]"
    merge_expr = _state_struct(
        f"{outcome}.state", f"run.accepted + coalesce({outcome}.accepted, 0)"
    )
    fold_expr = f"aggregate(sort_array(collect_list(part)), {_state_struct('0', '0L')}, (run, part) -> {merge_expr})"
    is_final = _is_in(
        "run.state", [state_ids[state] for state in template.final_states]
    )
    return (
        blocks.groupBy("conv_id")
        .agg(*aliased_columns(n_turns="sum(n_turns)", run=fold_expr))
        .selectExpr(
            "conv_id",
            "n_turns",
            "IF(run.state IS NULL, run.accepted, NULL) AS first_invalid",
            "run.state IS NOT NULL AS valid",
            f"coalesce({is_final}, false) AS complete",
        )
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Build one training example per conversation: validation results, ``segments`` and full ``text``.

    Invalid conversations are formatted too, and left for the caller to filter. Each example is one
    row and must fit in memory; for longer logs, use ``emit_segments`` and ``validate_conversations``.
    """
    sorted_turns = (
        "sort_array(collect_list(struct(turn IS NULL AS last, turn, role, segments)))"
    )
    conversation_segments = (
        emit_segments(turns, template)
        .groupBy(*aliased_columns(conversation="struct(conv_id)"))
        .agg(*aliased_columns(segments=f"flatten({sorted_turns}.segments)"))
    )
    validation_results = validate_conversations(turns, template)
    return (
        validation_results.selectExpr("*", "struct(conv_id) AS conversation")
        .join(conversation_segments, "conversation")
        .selectExpr("* EXCEPT (conversation)", "concat_ws('', segments.text) AS text")
    )


def parse_turns(formatted_text: str, template: ChatTemplate = CHATML) -> str:
    """Return SQL that parses formatted text back into an array of ``(role, text)`` structs."""
    role_end = _regex_literal(template.role_end)
    turn_end = _regex_literal(template.turn_end)
    turn_pattern = literal(
        rf"(?s)\A((?:[^\\{role_end}]++|\\.)*+){role_end}(.*){turn_end}\z"
    )
    role, text = (
        _unescape_text(f"regexp_extract(turn, {turn_pattern}, {group})")
        for group in (1, 2)
    )
    parts = f"split({formatted_text}, {literal(_regex_literal(template.turn_start))})"
    turns = f"filter({parts}, (piece, place) -> place > 0)"
    return f"transform({turns}, turn -> named_struct('role', {role}, 'text', {text}))"


def extract_loss_text(segments: str) -> str:
    """Return SQL that concatenates and unescapes all text that contributes to the loss."""
    return _unescape_text(
        f"concat_ws('', filter({segments}, segment -> segment.loss).text)"
    )


def _normalize_turns(turns: DataFrame) -> DataFrame:
    return turns.selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )


def _state_struct(state: str, accepted: str) -> str:
    """Return SQL for a struct of the state (null after an invalid role) and accepted turn count.

    The cast makes the state nullable. Otherwise, ``aggregate`` would read null as the initial state.
    """
    return f"CAST(struct({state}, {accepted}) AS STRUCT<state INT, accepted BIGINT>)"


def _is_in(value: str, values) -> str:
    return f"{value} IN ({sql_literals(values)})" if values else "false"


def _regex_literal(text: str) -> str:
    return "".join(f"\\x{{{ord(character):x}}}" for character in text)


def _escape_text(text: str, template: ChatTemplate, also: str = "") -> str:
    for character in _ESCAPE + also:
        text = f"replace({text}, {literal(character)}, {literal(_ESCAPE + character)})"
    control_start_pattern = "|".join(
        f"{_regex_literal(control[0])}(?={_regex_literal(control[1:])})"
        for control in template.control_strings
    )
    return rf"regexp_replace({text}, {literal(control_start_pattern)}, r'$0\\')"


def _unescape_text(text: str) -> str:
    return rf"regexp_replace({text}, r'(?s)\\(.)', '$1')"
