"""Chat training text from records of many layouts.

Datasets store conversations as lists of messages, as instruction and output,
as prompt and response, or as one row per turn. A record's layout is known by
its fingerprint, a hash of its nested field paths. The fingerprint selects a
mapping, a Spark expression that gives the record's turns in one form: role
and text.

Turns are then written with a mark at their start, between role and text, and
at their end. Texts may hold such marks themselves, so marks inside texts get a
backslash after their first character, and those that have backslashes there
get one more. Taking one away gives back the text.

The result has one row per turn, in order; a conversation's training text is
what its rows say together. ``loss_start`` and ``loss_length`` tell which of a
row's characters a model is trained on: those of an assistant's text.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from basketflow.llm.ordered import digest_runs, turn_order

TURN_START, ROLE_END, TURN_END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: Marks of common chat templates after their first character: <|name|>, <s>, </s>, <SYS>, [INST] and their closing forms.
MARKS = r"(?:\|[a-z_]+\|>|/?s>|/?SYS>|/?INST\])"

#: Fields that may hold a conversation, in one schema for all layouts.
RECORD_SCHEMA = """messages array<struct<role string, content string>>, conversations array<struct<`from` string, value string>>,
    system string, instruction string, input string, output string, prompt string, completion string, response string,
    question string, answer string, role string, text string"""


@dataclass(frozen=True)
class Layout:
    """Nested field paths of a layout, and the SQL that gives its turns as an array of role and text."""

    paths: tuple[str, ...]
    turns: str

    @property
    def fingerprint(self) -> str:
        return hashlib.sha256("\n".join(sorted(self.paths)).encode()).hexdigest()


def exchange(question: str, answer: str, system: str = "") -> str:
    """SQL for the turns of one question and its answer."""
    first = f"named_struct('role', 'system', 'text', {system}), " if system else ""
    return f"array({first}named_struct('role', 'user', 'text', {question}), named_struct('role', 'assistant', 'text', {answer}))"


MESSAGES = "transform(messages, m -> named_struct('role', m.role, 'text', m.content))"
SPEAKERS = """transform(conversations, m -> named_struct(
    'role', case m.`from` when 'human' then 'user' when 'gpt' then 'assistant' else m.`from` end, 'text', m.value))"""
LAYOUTS = [
    Layout(("messages[].role", "messages[].content"), MESSAGES),
    Layout(("messages[].role", "messages[].content", "prompt"), MESSAGES),
    Layout(("conversations[].from", "conversations[].value"), SPEAKERS),
    Layout(("instruction", "output"), exchange("instruction", "output")),
    Layout(("instruction", "input", "output"), exchange("concat_ws('\n\n', instruction, nullif(input, ''))", "output")),
    Layout(("prompt", "completion"), exchange("prompt", "completion")),
    Layout(("prompt", "response"), exchange("prompt", "response")),
    Layout(("system", "prompt", "response"), exchange("prompt", "response", "system")),
    Layout(("system", "question", "response"), exchange("question", "response", "system")),
    Layout(("question", "answer"), exchange("question", "answer")),
    Layout(("role", "text"), "array(named_struct('role', role, 'text', text))"),
]


def field_paths(kind: DataType, path: str = "") -> list[str]:
    """The paths of all plain fields, such as ``messages[].role``."""
    if isinstance(kind, StructType):
        return [p for f in kind for p in field_paths(f.dataType, f"{path}.{f.name}" if path else f.name)]
    return field_paths(kind.elementType, f"{path}[]") if isinstance(kind, ArrayType) else [path]


def turns_of_table(table: DataFrame, id_col: str, fields: list[str], order: list[Column] | None = None) -> DataFrame:
    """``id_col``, ``place``, ``role`` and ``text`` of each turn; ``fields`` are the columns that hold the conversation.

    The table's schema gives the fingerprint; a layout that isn't known raises
    an error. Rows of a conversation go to one partition by ``order``, and
    ``place`` counts the turns within a row. Other columns are ignored.
    """
    fingerprint = Layout(tuple(field_paths(table.select(*fields).schema)), "").fingerprint
    layout = next((known for known in LAYOUTS if known.fingerprint == fingerprint), None)
    if layout is None:
        raise ValueError(f"no mapping for records with the fields {fields}")
    if order:
        table = table.repartition(id_col).sortWithinPartitions(id_col, *order)
    return table.select(id_col, F.posexplode(F.expr(layout.turns)).alias("place", "turn")).select(id_col, "place", "turn.*")


def turns_of_json(records: DataFrame, id_col: str, json_col: str) -> DataFrame:
    """``id_col``, ``place``, ``role`` and ``text`` of each turn of JSON records, which may all differ in layout.

    Each record has its own fingerprint, of the fields that are there and not
    null; fields that no layout uses don't count. A record that is null, broken
    or of an unknown layout has no turns.
    """
    parsed = records.select(id_col, F.from_json(json_col, RECORD_SCHEMA).alias("record")).select(id_col, "record.*")
    known = sorted({path for layout in LAYOUTS for path in layout.paths})
    present = [F.when(_first_value(path).isNotNull(), F.lit(path)) for path in known]
    marked = parsed.withColumn("fingerprint", F.sha2(F.concat_ws("\n", *present), 256))
    turns = F.coalesce(*(F.when(F.col("fingerprint") == layout.fingerprint, F.expr(layout.turns)) for layout in LAYOUTS))
    return marked.select(id_col, F.posexplode(turns).alias("place", "turn")).select(id_col, "place", "turn.*")


def _first_value(path: str) -> Column:
    """The field at ``path``; within a list, of the first element that has one."""
    outer, inside, field = path.partition("[].")
    return F.get(F.filter(F.col(outer)[field], lambda value: value.isNotNull()), F.lit(0)) if inside else F.col(path)


def escape_marks(text: Column) -> Column:
    """``text`` without any mark of a chat template."""
    return F.regexp_replace(text, rf"([<\[])(\\*{MARKS})", r"$1\\$2")


def unescape_marks(text: Column) -> Column:
    """The text that ``escape_marks`` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*{MARKS})", "$1$2")


def format_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with ``formatted``, ``loss_start`` (from 0) and ``loss_length`` in place of role and text.

    A null role or text counts as empty. Turns that aren't an assistant's have
    a loss length of 0. Order and partitions stay as they are.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    head = F.concat(F.lit(TURN_START), escape_marks(role), F.lit(ROLE_END))
    parts = turns.withColumns({"head": head, "body": escape_marks(text)})
    trained = F.when(F.col("role") == "assistant", F.char_length("body")).otherwise(0)
    kept = [name for name in turns.columns if name not in ("role", "text")]
    return parts.select(
        *kept,
        F.concat("head", "body", F.lit(TURN_END)).alias("formatted"),
        F.char_length("head").alias("loss_start"),
        trained.alias("loss_length"),
    )


def read_turns(formatted: DataFrame) -> DataFrame:
    """``formatted`` with the ``role`` and ``text`` it was written from, and ``loss_text``, the text under the loss mask or null."""
    head = F.substring_index("formatted", ROLE_END, 1)
    body = F.expr(f"substring(formatted, char_length(head) + {len(ROLE_END) + 1}, char_length(formatted) - char_length(head) - {len(ROLE_END + TURN_END)})")
    loss = F.expr("substring(formatted, loss_start + 1, loss_length)")
    return (
        formatted.withColumn("head", head)
        .withColumns({"role": unescape_marks(F.expr(f"substring(head, {len(TURN_START) + 1})")), "text": unescape_marks(body)})
        .withColumn("loss_text", F.when(F.col("loss_length") > 0, unescape_marks(loss)))
        .drop("head")
    )


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations of one row per turn, and sum up what reading them back gives.

    One row per ``conv_id``: turns, digests of all turns and of the text under
    the loss mask, and their characters. Repeated rows are turns of their own;
    no rows give none.
    """
    turns = turns_of_table(conversations, "conv_id", ["role", "text"], turn_order())
    read = read_turns(format_turns(turns))
    columns = {
        "turns_sha256": F.concat("role", F.lit("\n"), "text", F.lit("\n")),
        "loss_sha256": F.col("loss_text"),
        "n_turns": F.lit(1),
        "loss_chars": F.coalesce(F.char_length("loss_text"), F.lit(0)),
        "formatted_chars": F.char_length("formatted"),
    }
    named = read.select("conv_id", *(column.alias(name) for name, column in columns.items()))
    digests = digest_runs(named, ["turns_sha256", "loss_sha256"], ["n_turns", "loss_chars", "formatted_chars"])
    return digests.select("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
