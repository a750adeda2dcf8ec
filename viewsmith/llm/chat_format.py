"""Chat records of many layouts as one training format with a loss mask.

Chat data comes as prompts with completions, as instructions with inputs, or as lists
of messages under various names. The layout of a record shows in the paths of its
fields, and a hash of these paths, its fingerprint, picks a declared mapping that
turns the record into roles and texts. Fields known to only describe a record, such as
its id, don't count; any other might carry a turn. These are written with control strings
around each turn; the same strings inside a text are escaped so that they can be
restored, and the spans of the assistant's texts form the loss mask.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Messages(NamedTuple):
    """A record with a list of turns under ``field``."""

    field: str
    role: str
    text: str


class Fields(NamedTuple):
    """A record whose own fields are the turns, as ``(role, fields)``; the texts of
    several fields are joined by an empty line."""

    turns: tuple[tuple[str, tuple[str, ...]], ...]


ASSISTANT = "assistant"
ROLE_NAMES = {"human": "user", "gpt": ASSISTANT, "model": ASSISTANT}
METADATA = {"id", "uuid", "idx", "index", "prompt_id", "conv_id", "conversation_id", "source", "dataset", "category",
            "lang", "language", "model", "timestamp", "created_at", "tags", "score", "metadata"}
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"

# Beginnings of control strings, of this format and of common others, after < or [.
CONTROL = r"(?=\||/?s>|/?INST\]|/?SYS>>)"


def field_paths(value, path: str = "") -> set[str]:
    """Paths of all nested fields of a record; elements of a list share theirs, and an
    empty list has one for its missing elements."""
    if isinstance(value, dict):
        return {p for name, x in value.items() for p in {f"{path}.{name}"} | field_paths(x, f"{path}.{name}")}
    if isinstance(value, list):
        if not value:
            return {f"{path}[]"}
        return {p for x in value for p in field_paths(x, f"{path}[]")}
    return set()


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode("utf-8")).hexdigest()[:16]


def layout_of(record: dict) -> str:
    """The fingerprint of a record without its :data:`METADATA`."""
    return fingerprint(field_paths({name: x for name, x in record.items() if name not in METADATA}))


def _layouts() -> dict[str, Messages | Fields]:
    declared = [
        ({"messages": []}, Messages("messages", "role", "content")),
        ({"conversations": []}, Messages("conversations", "from", "value")),
        ({"messages": [{"role": "", "content": ""}]}, Messages("messages", "role", "content")),
        ({"messages": [{"turn": 0, "role": "", "text": ""}]}, Messages("messages", "role", "text")),
        ({"conversations": [{"from": "", "value": ""}]}, Messages("conversations", "from", "value")),
        ({"prompt": "", "completion": ""}, Fields((("user", ("prompt",)), (ASSISTANT, ("completion",))))),
        ({"prompt": "", "response": ""}, Fields((("user", ("prompt",)), (ASSISTANT, ("response",))))),
        ({"instruction": "", "output": ""}, Fields((("user", ("instruction",)), (ASSISTANT, ("output",))))),
        ({"instruction": "", "input": "", "output": ""},
         Fields((("user", ("instruction", "input")), (ASSISTANT, ("output",))))),
    ]
    return {layout_of(example): mapping for example, mapping in declared}


LAYOUTS = _layouts()


def canonical_turns(record: dict, mapping: Messages | Fields) -> list[tuple[str, str]]:
    """Roles and texts of a record; null ones are empty."""
    if isinstance(mapping, Messages):
        turns = [(x[mapping.role] or "", x[mapping.text] or "") for x in record[mapping.field]]
        return [(ROLE_NAMES.get(role, role), text) for role, text in turns]
    return [(role, "\n\n".join(record[name] for name in names if record[name])) for role, names in mapping.turns]


def escaped(text: str) -> str:
    """``text`` with a backslash in each control string; existing ones get one more."""
    return re.sub(rf"([<\[]\\*){CONTROL}", r"\1\\", text)


def restored(text: str) -> str:
    """What :func:`escaped` was given."""
    return re.sub(rf"([<\[]\\*)\\{CONTROL}", r"\1", text)


def write_chat(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted chat, and the start and end of each assistant text in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escaped(role)}{TEXT}", escaped(text)
        if role == ASSISTANT:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_chat(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted chat."""
    turns = [turn.split(TEXT, 1) for turn in formatted.replace(END, TURN).split(TURN) if TEXT in turn]
    return [(restored(role), restored(text)) for role, text in turns]


def formatted_chat(record: Column, layouts: dict[str, Messages | Fields] | None = None) -> Column:
    """Struct of ``layout`` (fingerprint), ``formatted`` and ``loss_spans`` for records in
    JSON. Null, broken and unknown records have no formatted text; of unknown ones
    the fingerprint tells which layout to declare. ``layouts`` has mappings by
    :func:`layout_of` besides the known :data:`LAYOUTS`."""
    known = LAYOUTS | (layouts or {})

    @F.pandas_udf("layout string, formatted string, loss_spans array<struct<start: int, end: int>>")
    def of(records: pd.Series) -> pd.DataFrame:
        rows = []
        for source in records:
            try:
                content = json.loads(source or "null")
            except ValueError:
                content = None
            layout = layout_of(content) if isinstance(content, dict) else None
            if layout in known:
                formatted, spans = write_chat(canonical_turns(content, known[layout]))
                rows.append((layout, formatted, [{"start": a, "end": b} for a, b in spans]))
            else:
                rows.append((layout, None, None))
        return pd.DataFrame(rows, columns=["layout", "formatted", "loss_spans"])

    return of.asNondeterministic()(record)


def conversation_records(rows: DataFrame) -> DataFrame:
    """``conv_id`` and ``record``, one JSON record per conversation, from a row per turn
    (conv_id, turn, role, text). Turns of equal number follow each other by role and
    text, and repeated rows stay; a null conv_id is a conversation like any other."""
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return (rows.groupBy("conv_id").agg(turns.alias("messages"))
            .select("conv_id", F.to_json(F.struct("messages"), {"ignoreNullFields": "false"}).alias("record")))


def format_chats(records: DataFrame, layouts: dict[str, Messages | Fields] | None = None) -> DataFrame:
    """``conv_id``, ``layout``, ``formatted`` and ``loss_spans`` of each record; for
    ``layouts`` see :func:`formatted_chat`."""
    return (records.select("conv_id", formatted_chat(F.col("record"), layouts).alias("chat"))
            .select("conv_id", "chat.*"))


def chat_digests(chats: DataFrame) -> DataFrame:
    """What the formatted chats say when they are read back: per conversation the number
    and a digest of its turns, and length and digest of the text under the loss mask."""
    @F.pandas_udf("turns array<struct<role: string, text: string>>, loss string")
    def read(formatted: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = [([{"role": role, "text": text} for role, text in read_chat(chat)],
                 "".join(restored(chat[x["start"]:x["end"]]) for x in masked))
                for chat, masked in zip(formatted, spans)]
        return pd.DataFrame(rows, columns=["turns", "loss"])

    back = chats.where("formatted is not null").select(
        "conv_id", "formatted", read.asNondeterministic()("formatted", "loss_spans").alias("back"))
    lines = F.transform("back.turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n")))
    return back.select("conv_id", F.size("back.turns").cast("bigint").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("back.loss").cast("bigint").alias("loss_chars"),
                       F.sha2("back.loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("bigint").alias("formatted_chars"))
