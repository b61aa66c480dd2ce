"""Chat formatting: records of many layouts become turns, and turns become templated text with a loss mask."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain, combinations
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>"


class Layout(NamedTuple):
    """Where records of one kind keep their turns.

    ``turns`` lists ``(role, fields)``: the fields' texts, joined by an empty
    line, are one turn. ``messages`` names a list and the role and text fields
    of its members, which follow. ``optional`` paths may be missing, and those
    that nothing reads may simply stand beside the rest. ``roles`` renames.
    """

    name: str
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    messages: tuple[str, str, str] | None = None
    optional: tuple[str, ...] = ()
    roles: Mapping[str, str] = {}

    def paths(self) -> set[str]:
        """All field paths that the layout knows."""
        read = {field for _, fields in self.turns for field in fields}
        if self.messages:
            members, role, text = self.messages
            read |= {f"{members}[].{role}", f"{members}[].{text}"}
        return read | set(self.optional)

    def fingerprints(self) -> Iterator[int]:
        """Of every allowed combination of its paths."""
        needed = sorted(self.paths() - set(self.optional))
        for left in chain.from_iterable(combinations(self.optional, n) for n in range(len(self.optional) + 1)):
            yield fingerprint([*needed, *left])

    def read(self, record: dict) -> list[tuple[str | None, str]]:
        """The record's turns as role and text."""
        found = [(role, "\n\n".join(part for part in (plain(record.get(f)) for f in fields) if part))
                 for role, fields in self.turns if any(f in record for f in fields)]
        if self.messages:
            members, role, text = self.messages
            found += [(member.get(role), plain(member.get(text))) for member in record[members]]
        return [(self.roles.get(role, role) if isinstance(role, str) else None, text) for role, text in found]


LAYOUTS = (
    Layout("messages", messages=("messages", "role", "content"), optional=("system", "prompt"),
           turns=(("system", ("system",)),)),
    Layout("message parts", messages=("messages", "role", "content"), turns=(("system", ("system",)),),
           optional=("system", "messages[].content", "messages[].content[].text", "messages[].content[].type")),
    Layout("conversations", messages=("conversations", "from", "value"), turns=(("system", ("system",)),),
           optional=("system",), roles={"human": "user", "gpt": "assistant"}),
    Layout("instruction", optional=("system", "input"),
           turns=(("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout("completion", (("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("response", (("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",))),
           optional=("system",)),
    Layout("question", (("user", ("question",)), ("assistant", ("answer",)))),
)

TURN_FIELDS = "place int, layout string, role string, text string"


def fingerprint(paths: Sequence[str]) -> int:
    """The hash of a set of field paths."""
    return xxhash.xxh64_intdigest("\n".join(sorted(paths)))


def field_paths(value: object, path: str = "") -> Iterator[str]:
    """The paths of all values inside ``value``; members of a list share theirs (``messages[].role``)."""
    if isinstance(value, dict) and value:
        for name, member in value.items():
            yield from field_paths(member, f"{path}.{name}" if path else name)
    elif isinstance(value, list) and value:
        for member in value:
            yield from field_paths(member, f"{path}[]")
    else:
        yield path


def plain(value: object) -> str:
    """A text, the joined texts of its parts, or an empty one."""
    if isinstance(value, list):
        return "".join(plain(part.get("text") if isinstance(part, dict) else part) for part in value)
    return "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def canonical_turns(records: DataFrame, record: str = "record", layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """One row per turn of the JSON objects in column ``record``: the other columns, ``place, layout, role, text``.

    A record's nested field paths are hashed, leaving out those no layout
    knows, and the hash selects the layout that says where its turns are.
    ``place`` numbers its turns from 0. A record that is null, no JSON object
    or of no known layout keeps one row with a null ``layout``, so that none
    is lost unseen. Rows that repeat stay; an empty table gives an empty one.
    The new columns replace any of the same name.
    """
    known = set().union(*(layout.paths() for layout in layouts))
    by_fingerprint = {print_: layout for layout in reversed(layouts) for print_ in layout.fingerprints()}

    def turns(text: str | None) -> list[tuple[int, str | None, str | None, str | None]]:
        try:
            parsed = json.loads(text or "null")
            layout = by_fingerprint.get(fingerprint({p for p in field_paths(parsed) if p in known}))
            if isinstance(parsed, dict) and layout:
                return [(i, layout.name, *turn) for i, turn in enumerate(layout.read(parsed))]
        except (ValueError, RecursionError, AttributeError):  # no JSON, or lists that mix objects and other values
            pass
        return [(0, None, None, None)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, *turn) for row, text in enumerate(batch[record].to_pylist()) for turn in turns(text)]
            rows, place, layout, role, text = zip(*found) if found else [()] * 5
            others = batch.drop_columns([record]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*others.columns, pa.array(place, pa.int32()), *(pa.array(c, pa.string()) for c in (layout, role, text))],
                [*others.schema.names, "place", "layout", "role", "text"])

    kept = records.drop(*(name for name in ("place", "layout", "role", "text") if name != record))
    fields = [field for field in kept.schema.fields if field.name != record]
    return kept.mapInArrow(read, T.StructType([*fields, *T.StructType.fromDDL(TURN_FIELDS).fields]))


def escaped(text: Column) -> Column:
    r"""``text`` without control strings: each ``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def formatted_turns(turns: DataFrame) -> DataFrame:
    """Adds ``formatted``, the turn in the chat template, and the span the model learns from.

    A conversation's text is that of its turns in order. ``loss_start`` (in
    code points, from 0) and ``loss_chars`` mark the text of assistant turns
    and are null for others. Control strings inside texts and roles are
    escaped, and so are line ends in roles. Null roles and texts count as empty.
    """
    role = F.regexp_replace(F.regexp_replace(escaped(F.coalesce("role", F.lit(""))), "%", "%25"), "\n", "%0A")
    head = F.concat(F.lit(START), role, F.lit("\n"))
    text = escaped(F.coalesce("text", F.lit("")))
    learned = F.col("role") == "assistant"
    return turns.withColumns({
        "formatted": F.concat(head, text, F.lit(END + "\n")),
        "loss_start": F.when(learned, F.char_length(head)),
        "loss_chars": F.when(learned, F.char_length(text))})


def parsed_turns(formatted: DataFrame) -> DataFrame:
    """Adds ``role`` and ``text`` as read from ``formatted``, and ``learned``, the text under the loss mask."""
    form = r"(?s)^<\|im_start\|>([^\n]*)\n(.*)<\|im_end\|>\n$"
    role = F.regexp_replace(F.regexp_replace(F.regexp_extract("formatted", form, 1), "%0A", "\n"), "%25", "%")
    return formatted.withColumns({
        "role": unescaped(role),
        "text": unescaped(F.regexp_extract("formatted", form, 2)),
        "learned": unescaped(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_chars")))})


#: What ``conversation_digests`` returns.
DIGESTS = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
           "formatted_chars bigint")


def conversation_digests(formatted: DataFrame, order: Sequence[str] = ("turn", "place")) -> DataFrame:
    """Per conversation, read back from its formatted turns: size and digests of its turns and of what is learned.

    ``turns_sha256`` covers role, line end, text, line end of every turn;
    ``loss_chars`` and ``loss_sha256`` the text under the loss mask. Turns
    follow ``order``, nulls first, and equal places the formatted text. Rows
    pass a task one after another, so a conversation of any length fits.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []
        for batch in batches:
            done = []
            for conv_id, role, text, learned, chars in zip(*(column.to_pylist() for column in batch.columns)):
                if not held or conv_id != current:
                    done += [(current, *summary(held))] if held else []
                    current, held = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                held[0] += 1
                held[1].update(f"{role}\n{text}\n".encode())
                held[2] += len(learned or "")
                held[3].update((learned or "").encode())
                held[4] += chars
            yield rows(done)
        yield rows([(current, *summary(held))] if held else [])

    def summary(held: list) -> list:
        return [value if isinstance(value, int) else value.hexdigest() for value in held]

    def rows(done: list[tuple]) -> pa.RecordBatch:
        long, text = pa.int64(), pa.string()
        columns = zip(*done) if done else [()] * 6
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(columns, (long, long, text, long, text, long))],
            [column.split()[0] for column in DIGESTS.split(", ")])

    together = (formatted.select(F.col("conv_id").cast("bigint").alias("conv_id"), *order, "formatted", "loss_start",
                                 "loss_chars")
                .repartition("conv_id").sortWithinPartitions("conv_id", *order, "formatted"))
    return parsed_turns(together).select("conv_id", "role", "text", "learned", F.char_length("formatted")) \
        .mapInArrow(digest, DIGESTS)


def format_conversations(messages: DataFrame) -> DataFrame:
    """Formatted turns of a table with one message a row (``conv_id, turn, role, text``)."""
    one = F.struct(F.col("role"), F.col("text").alias("content"))
    records = messages.select("conv_id", "turn", F.to_json(
        F.struct(F.array(one).alias("messages")), {"ignoreNullFields": "false"}).alias("record"))
    return formatted_turns(canonical_turns(records))
