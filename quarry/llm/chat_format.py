"""Bring chat records of different layouts into one training format.

A record is JSON.  The paths of its fields, hashed, are its layout's
fingerprint, and the fingerprint selects the mapping that says where the turns
are.  Adding a data source means adding a :class:`Layout`, not code; records of
unknown layouts are kept aside with their fingerprint.

The format marks turns by control strings.  Control strings inside texts are
escaped, and reading a formatted chat gives every text back exactly.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import chunks

START, END = "<|im_start|>", "<|im_end|>\n"

#: Role names of common chat exports, and the canonical ones.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant"}

_STEP = re.compile(r'("(?:[^"\\]|\\.)*"|[^."\[]+)((?:\[\])*)')
_CHAT = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)
_TURNS = "array<struct<role: string, text: string>>"
_LOSS = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class Turn:
    """One turn of a fixed role, made of the texts at some paths, with a blank line between them."""

    role: str
    texts: tuple[str, ...]


@dataclass(frozen=True)
class Messages:
    """A list of turns: the path of the list, and role and text within each of its elements."""

    items: str
    role: str
    text: str
    names: dict[str, str] = field(default_factory=dict, hash=False)


@dataclass(frozen=True)
class Layout:
    """Where the turns of a kind of record are.

    ``optional`` paths may be missing; paths that no turn uses may be named
    there too, such as a source or a number.
    """

    name: str
    turns: tuple[Turn | Messages, ...]
    optional: tuple[str, ...] = ()

    def path_sets(self) -> Iterator[frozenset[str]]:
        """Every set of field paths that records of this layout can have."""
        fixed = {path for turn in self.turns if isinstance(turn, Turn) for path in turn.texts}
        lists = [turn for turn in self.turns if isinstance(turn, Messages)]
        filled = fixed | {f"{m.items}.{name}" for m in lists for name in (m.role, m.text)}
        for paths in (filled, fixed | {m.items for m in lists}):
            for n in range(len(self.optional) + 1):
                for present in combinations(self.optional, n):
                    yield frozenset(paths.difference(self.optional).union(present))


LAYOUTS = (
    Layout("messages", (Messages("messages[]", "role", "content", ROLE_NAMES),)),
    Layout("message parts", (Messages("messages[]", "role", "content[].text", ROLE_NAMES),), ("messages[].content[].type",)),
    Layout("conversations", (Turn("system", ("system",)), Messages("conversations[]", "from", "value", ROLE_NAMES)), ("system",)),
    Layout("turns", (Messages("turns[]", "role", "text"),)),
    Layout("prompt and completion", (Turn("system", ("system",)), Turn("user", ("prompt",)), Turn("assistant", ("completion",))), ("system",)),
    Layout("prompt and response", (Turn("system", ("system",)), Turn("user", ("prompt",)), Turn("assistant", ("response",))), ("system",)),
    Layout("question and answer", (Turn("user", ("question",)), Turn("assistant", ("answer",)))),
    Layout("instruction", (Turn("system", ("system",)), Turn("user", ("instruction", "input")), Turn("assistant", ("output",))), ("system", "input")),
)


def _step(name: str) -> str:
    return name if name.isidentifier() else json.dumps(name)


def field_paths(value, path: str = "") -> set[str]:
    """The paths of all fields of a record that hold no further fields; ``[]`` stands for a list's elements."""
    if isinstance(value, dict) and value:
        return set().union(*[field_paths(v, f"{path}.{_step(k)}" if path else _step(k)) for k, v in value.items()])
    if isinstance(value, list):
        return set().union(*[field_paths(v, f"{path}[]") for v in value]) if value else {f"{path}[]"}
    return {path}


def fingerprint(paths: set[str] | frozenset[str]) -> str:
    return blake2b("\n".join(sorted(paths)).encode("utf-8", "replace"), digest_size=8).hexdigest()


def _values(value, path: str) -> list:
    """All values at a path, in order; missing and null ones are left out."""
    for name, lists in _STEP.findall(path):
        name = json.loads(name) if name[0] == '"' else name
        value = [v[name] for v in (value if isinstance(value, list) else [value]) if isinstance(v, dict) and v.get(name) is not None]
        for _ in range(len(lists) // 2):
            value = [x for v in value for x in (v if isinstance(v, list) else [v]) if x is not None]
    return value


def _text(values: list, between: str = "") -> str:
    return between.join(v if isinstance(v, str) else json.dumps(v, ensure_ascii=False) for v in values)


def canonical_turns(record: dict, layout: Layout) -> list[tuple[str, str]]:
    """Role and text of each turn of a record."""
    turns = []
    for turn in layout.turns:
        if isinstance(turn, Turn):
            if values := [v for path in turn.texts for v in _values(record, path)]:
                parts = values if len(values) == 1 else [v for v in values if v != ""]
                turns.append((turn.role, _text(parts, "\n\n")))
        else:
            for item in _values(record, turn.items):
                role = _text(_values(item, turn.role))
                turns.append((turn.names.get(role, role), _text(_values(item, turn.text))))
    return turns


def escape(text: str) -> str:
    """The text with a backslash more in each ``<|``, ``<\\|``, ..., so that it holds no control string."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text) if "|" in text else text


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text) if "|" in text else text


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def write_chat(turns: list[tuple[str, str]], learned: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The formatted chat, and start and end of each text that a model should learn to write."""
    parts, at, loss = [], 0, []
    for role, text in turns:
        head, body = f"{START}{_escape_role(role)}\n", escape(text)
        if role == learned:
            loss.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), loss


def read_chat(chat: str) -> list[tuple[str, str]]:
    """The turns of a formatted chat, as they were before it was formatted."""
    return [(_unescape_role(role), unescape(text)) for role, text in _CHAT.findall(chat)]


def format_chats(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS, learned: str = "assistant") -> DataFrame:
    """Format every record: ``conv_id, fingerprint, layout, chat, loss``.

    ``records`` has ``conv_id`` and the JSON text ``record``.  ``loss`` holds
    start and end, in characters of ``chat``, of the texts of role ``learned``.
    Null fields count as missing and missing texts as empty; a record without
    turns gives an empty chat.  Records of unknown layout have a fingerprint,
    but no layout and chat; null records and texts that are not one JSON
    object have no fingerprint either.  Repeated rows are each formatted.
    """
    known = {fingerprint(paths): layout for layout in reversed(layouts) for paths in layout.path_sets()}

    def convert(text: str | None) -> tuple:
        try:
            record = json.loads(text or "")
        except (ValueError, RecursionError):
            record = None
        if not isinstance(record, dict):
            return None, None, None, None
        found = fingerprint(field_paths(record))
        if found not in known:
            return found, None, None, None
        chat, loss = write_chat(canonical_turns(record, known[found]), learned)
        if "\\ud" in text.lower():  # half a character, which no text can hold, becomes a question mark
            chat = chat.encode("utf-8", "replace").decode()
        return found, known[found].name, chat, [{"start": start, "end": end} for start, end in loss]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.string(), pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
        for batch in chunks(batches, "record"):
            columns = zip(*map(convert, batch["record"].to_pylist()))
            yield pa.RecordBatch.from_arrays([batch["conv_id"], *map(pa.array, columns, kinds)], names=["conv_id", "fingerprint", "layout", "chat", "loss"])

    schema = f"conv_id {dict(records.dtypes)['conv_id']}, fingerprint string, layout string, chat string, loss {_LOSS}"
    return records.select("conv_id", "record").mapInArrow(work, schema)


def read_chats(formatted: DataFrame) -> DataFrame:
    """``conv_id, turns, learned, chars``: each formatted chat's turns, the original texts under its loss mask and its length."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns_kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in chunks(batches, "chat"):
            chats, losses = batch["chat"].to_pylist(), batch["loss"].to_pylist()
            turns = [[{"role": role, "text": text} for role, text in read_chat(chat)] for chat in chats]
            learned = [[unescape(chat[span["start"] : span["end"]]) for span in loss] for chat, loss in zip(chats, losses)]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(turns, turns_kind), pa.array(learned, pa.list_(pa.string())), pa.array(map(len, chats), pa.int64())], names=["conv_id", "turns", "learned", "chars"])

    schema = f"conv_id {dict(formatted.dtypes)['conv_id']}, turns {_TURNS}, learned array<string>, chars long"
    return formatted.where(F.col("chat").isNotNull()).select("conv_id", "chat", "loss").mapInArrow(work, schema)


def gather_turns(rows: DataFrame) -> DataFrame:
    """Records of the layout ``turns`` from a table with a row for each turn: ``conv_id, turn, role, text``.

    Rows are ordered by ``turn``, those without one last, then by role and
    text.  Null roles and texts are empty; repeated rows are repeated turns.
    """
    turn = F.struct(F.col("turn").isNull().alias("last"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    ordered = F.transform(F.array_sort(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy("conv_id").agg(F.to_json(F.struct(ordered.alias("turns"))).alias("record"))
