"""Chat records of different layouts, turned into canonical turns and one training text.

A record's layout is known by a fingerprint: a hash over the paths of its fields that hold a value. Each known
fingerprint selects a declared mapping to turns, so a new layout is a new entry in ``LAYOUTS`` and no new code.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN = "array<struct<role:string,text:string>>"

# Paths of the fields that hold values -> the turns: (role, path) pairs for plain fields, or the paths of an
# array of messages and of the role and text in it.
LAYOUTS = {
    ("messages[].role", "messages[].text"): ("messages", "role", "text"),
    ("messages[].content", "messages[].role"): ("messages", "role", "content"),
    ("conversations[].from", "conversations[].value"): ("conversations", "from", "value"),
    ("completion", "prompt"): (("user", "prompt"), ("assistant", "completion")),
    ("prompt", "response"): (("user", "prompt"), ("assistant", "response")),
    ("instruction", "output"): (("user", "instruction"), ("assistant", "output")),
    ("input", "instruction", "output"): (("user", "instruction"), ("user", "input"), ("assistant", "output")),
}
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}

START, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Strings that steer a model in this or in other common templates; inside texts they are escaped.
CONTROLS = (START, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>",
            "<|endoftext|>")


def fingerprint(paths: tuple[str, ...]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _leaves(schema: T.StructType, before: str = "") -> Iterator[str]:
    for f in schema.fields:
        kind, path = f.dataType, before + f.name
        if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType):
            yield from (f"{path}[].{x.name}" for x in kind.elementType.fields)
        elif isinstance(kind, T.StructType):
            yield from _leaves(kind, path + ".")
        else:
            yield path


def layout_of(schema: T.StructType) -> Column:
    """The fingerprint of each record: a hash over the known paths of its schema that hold a value in it."""
    known = {p for paths in LAYOUTS for p in paths}

    def held(path: str) -> Column:
        outer, inner = (path.split("[].") + [""])[:2]
        there = F.exists(F.col(outer), lambda m: m[inner].isNotNull()) if inner else F.col(outer).isNotNull()
        return F.when(there, F.lit(path))

    paths = [held(p) for p in sorted(known & set(_leaves(schema)))]
    return F.sha2(F.concat_ws("\n", *paths), 256)


def canonical_turns(records: DataFrame) -> Column:
    """Turns of each record by the mapping of its layout; null for a layout that no mapping is declared for."""
    present, layout, turns = set(_leaves(records.schema)), layout_of(records.schema), F.lit(None).cast(TURN)
    for paths, mapping in LAYOUTS.items():
        if not set(paths) <= present:
            continue
        if isinstance(mapping[0], str):
            made = _message_turns(*mapping)
        else:
            made = F.array(*[_turn(F.lit(role), F.col(path)) for role, path in mapping])
        turns = F.when(layout == fingerprint(paths), made).otherwise(turns)
    return turns


def _canonical_role(role: Column) -> Column:
    for other, ours in ROLES.items():
        role = F.when(role == other, ours).otherwise(role)
    return role


def _message_turns(items: str, role: str, text: str) -> Column:
    return F.transform(F.col(items), lambda m: _turn(_canonical_role(m[role]), m[text]))


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


_REST = "|".join(re.escape(x[1:]) for x in CONTROLS)


def escape(text: Column) -> Column:
    """Put one more backslash after the first character of every control string, escaped ones included."""
    return F.regexp_replace(text, f"([<\\[])(\\\\*)(?={_REST})", "$1\\\\$2")


def unescape(text: Column) -> Column:
    """Undo ``escape``: take one backslash away."""
    return F.regexp_replace(text, f"([<\\[])\\\\(\\\\*)(?={_REST})", "$1$2")


def format_chats(records: DataFrame) -> DataFrame:
    """Add ``layout``, ``turns``, ``pieces`` and ``formatted`` to records of any mix of known layouts.

    ``formatted`` is the training text: for each turn a start mark, the role, a text mark, the text and an end
    mark. ``pieces`` is the same text cut where the loss mask changes: only pieces with ``loss`` count in
    training, and these are the assistant's texts. Control strings inside roles and texts are escaped, so
    ``read_turns`` gives back exactly what went in. Null roles and texts count as empty. A record whose
    layout is not declared keeps its fingerprint in ``layout`` and has null in the other columns; one without
    turns has an empty text. Existing columns of these names are replaced.
    """
    def cut(turn: Column) -> Column:
        def piece(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        return F.array(piece(F.concat(F.lit(START), escape(turn["role"]), F.lit(TEXT)), F.lit(False)),
                       piece(escape(turn["text"]), turn["role"] == "assistant"), piece(F.lit(END), F.lit(False)))

    made = records.withColumns({"layout": layout_of(records.schema), "turns": canonical_turns(records)})
    made = made.withColumn("pieces", F.flatten(F.transform("turns", cut)))
    return made.withColumn("formatted", F.array_join(F.transform("pieces", lambda p: p["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text."""
    ended = F.split(formatted, re.escape(END), -1)
    return F.transform(F.slice(ended, 1, F.size(ended) - 1), lambda t: F.struct(
        unescape(F.substr(F.substring_index(t, TEXT, 1), F.lit(len(START) + 1))).alias("role"),
        unescape(F.substr(t, F.instr(t, TEXT) + len(TEXT))).alias("text")))


def trained_texts(pieces: Column) -> Column:
    """The texts under the loss mask, unescaped, in order."""
    return F.transform(F.filter(pieces, lambda p: p["loss"]), lambda p: unescape(p["text"]))


def gather_conversations(rows: DataFrame) -> DataFrame:
    """One record (conv_id, messages) for each conversation of a table with a row per turn, in turn order.

    Equal rows stay as they are, as separate messages; equal turn numbers are ordered by role and text, and a
    null turn comes first. A conversation becomes one training text, so its rows have to meet in one task.
    """
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(message)).alias("messages"))
