"""Chat formatting of records in different layouts.

The nested field paths of a record are hashed to a fingerprint, which selects a declarative
mapping to canonical turns.  The turns are then written into one training text whose
control strings cannot come from the turns themselves, with a loss mask over what the
assistant says.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from roadlens.session import ship_package

SCHEMA = "id long, layout string, turns array<struct<role: string, text: string>>, formatted string, loss_mask array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class Layout:
    """Where a layout keeps its turns.

    ``turns`` names a list whose elements hold a role and a text.  Otherwise ``fields`` are
    ``(path, role)`` pairs; successive fields of one role form one turn.  ``optional``
    fields come before them and may be missing.
    """

    name: str
    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()
    optional: tuple[tuple[str, str], ...] = (("system", "system"),)

    def path_sets(self) -> Iterator[frozenset[str]]:
        own = {f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"} if self.turns else {p for p, _ in self.fields}
        spare = [p for p, _ in self.optional]
        for n in range(len(spare) + 1):
            yield from (frozenset(own.union(some)) for some in combinations(spare, n))


LAYOUTS = (
    Layout("turns", "turns", "role", "text"),
    Layout("messages", "messages", "role", "content"),
    Layout("conversations", "conversations", "from", "value"),
    Layout("instruction", fields=(("instruction", "user"), ("output", "assistant"))),
    Layout("instruction with input", fields=(("instruction", "user"), ("input", "user"), ("output", "assistant"))),
    Layout("instruction with context", fields=(("instruction", "user"), ("context", "user"), ("response", "assistant"))),
    Layout("instruction and response", fields=(("instruction", "user"), ("response", "assistant"))),
    Layout("prompt and response", fields=(("prompt", "user"), ("response", "assistant"))),
    Layout("prompt and completion", fields=(("prompt", "user"), ("completion", "assistant"))),
    Layout("question and answer", fields=(("question", "user"), ("answer", "assistant"))),
)
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(value: object, at: str = "") -> set[str]:
    """Paths of all leaves; list elements share the path ``name[]``."""
    if isinstance(value, dict):
        return {p for k, v in value.items() for p in field_paths(v, f"{at}.{k}" if at else k)}
    if isinstance(value, list):
        return {p for v in value for p in field_paths(v, f"{at}[]")}
    return {at}


def fingerprint(paths: set[str] | frozenset[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def canonical_turns(record: object, layouts: tuple[Layout, ...] = LAYOUTS) -> tuple[str | None, list[dict[str, str]]]:
    """Name of the record's layout and its turns; ``(None, [])`` if no layout fits.

    Fields that no layout uses don't count.  Where a record has the fields of several
    layouts, a list of turns goes before single fields, then the layout with the most
    fields.  Missing texts and roles are empty.
    """
    known, used = _mappings(layouts)
    paths = field_paths(record) & used
    layout = known.get(fingerprint(paths))
    if layout is None:
        held = [(layout, own) for layout in layouts for own in layout.path_sets() if own <= paths]
        if not held:
            return None, []
        layout = max(held, key=lambda found: (bool(found[0].turns), len(found[1])))[0]
    turns = [{"role": role, "text": _text(record[path])} for path, role in layout.optional if path in record]
    if layout.turns:
        said = [(_text(t.get(layout.role)), _text(t.get(layout.text))) for t in record[layout.turns]]
        return layout.name, turns + [{"role": ROLE_NAMES.get(role, role), "text": text} for role, text in said]
    for path, role in layout.fields:
        text = _text(record[path])
        if turns and turns[-1]["role"] == role:
            turns[-1]["text"] += f"\n{text}" if text else ""
        else:
            turns.append({"role": role, "text": text})
    return layout.name, turns


_KNOWN: dict[tuple[Layout, ...], tuple[dict[str, Layout], set[str]]] = {}


def _mappings(layouts: tuple[Layout, ...]) -> tuple[dict[str, Layout], set[str]]:
    if layouts not in _KNOWN:
        sets = [(paths, layout) for layout in layouts for paths in layout.path_sets()]
        _KNOWN[layouts] = {fingerprint(p): layout for p, layout in sets}, set().union(*(p for p, _ in sets))
    return _KNOWN[layouts]


def _text(value: object) -> str:
    return value if isinstance(value, str) else "" if value is None else json.dumps(value, ensure_ascii=False)


_CONTROL = re.compile(r"\\|<(?=/?turn)")
_TURN = re.compile(r'<turn role=("(?:[^"\\]|\\.)*+")>\n((?:[^\\<]++|\\.|<(?!/?turn))*+)</turn>\n', re.S)


def format_turns(turns: list[dict[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The training text of ``turns`` and the spans of what the assistant says in it.

    A backslash goes before every backslash and every control string inside a text.
    """
    parts, mask, at = [], [], 0
    for turn in turns:
        text = _CONTROL.sub(r"\\\g<0>", turn["text"])
        head = f"<turn role={json.dumps(turn['role'], ensure_ascii=False)}>\n"
        if turn["role"] == "assistant":
            mask.append((at + len(head), at + len(head) + len(text)))
        parts += head, text, "</turn>\n"
        at += len(head) + len(text) + len("</turn>\n")
    return "".join(parts), mask


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def parse_turns(formatted: str) -> list[dict[str, str]]:
    """The turns that :func:`format_turns` wrote."""
    turns, at = [], 0
    while at < len(formatted):
        turn = _TURN.match(formatted, at)
        if not turn:
            raise ValueError(f"no turn at character {at}")
        turns.append({"role": json.loads(turn[1]), "text": unescape(turn[2])})
        at = turn.end()
    return turns


def format_records(records: DataFrame, id_col: str = "id", json_col: str = "record",
                   layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Training texts of JSON records of any of ``layouts``, one row per record, as ``SCHEMA`` says.

    Records that are null, no JSON or of an unknown layout keep their row, with a null
    ``layout``, no turns and an empty text.  Repeated rows are formatted again; an empty
    table gives an empty result.
    """
    ship_package(records.sparkSession)

    def read(record: str | None) -> object:
        try:
            return json.loads(record or "null")
        except ValueError:
            return None

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        said = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            found = [canonical_turns(read(r.as_py()), layouts) for r in batch.column(1)]
            texts = [format_turns(turns) for _, turns in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([name for name, _ in found], pa.string()),
                 pa.array([turns for _, turns in found], said), pa.array([text for text, _ in texts], pa.string()),
                 pa.array([[{"start": a, "end": b} for a, b in mask] for _, mask in texts], spans)],
                ["id", "layout", "turns", "formatted", "loss_mask"])

    return records.select(F.col(id_col).cast("long"), F.col(json_col)).mapInArrow(convert, SCHEMA)


def conversation_records(rows: DataFrame) -> DataFrame:
    """One JSON record per ``conv_id`` from rows of ``conv_id``, ``turn``, ``role``, ``text``.

    Turns are in the order of ``turn``, a null one first; ties go by role, then text, and
    repeated rows stay.  Null roles and texts are empty.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    said = F.transform(F.array_sort(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy("conv_id").agg(F.to_json(F.struct(said.alias("turns"))).alias("record"))


def conversation_checks(rows: DataFrame) -> DataFrame:
    """Format conversations and report digests of the turns and of the trained text, read back from the result."""
    formatted = format_records(conversation_records(rows), "conv_id")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha = lambda text: hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
        for batch in batches:
            texts = batch.column(1).to_pylist()
            turns = [parse_turns(text) for text in texts]
            trained = ["".join(unescape(text[span["start"]:span["end"]]) for span in mask)
                       for text, mask in zip(texts, batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, turns), pa.int64()),
                 pa.array([sha("".join(f"{t['role']}\n{t['text']}\n" for t in said)) for said in turns]),
                 pa.array(map(len, trained), pa.int64()), pa.array(map(sha, trained)), pa.array(map(len, texts), pa.int64())],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("id", "formatted", "loss_mask").mapInArrow(
        check, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
