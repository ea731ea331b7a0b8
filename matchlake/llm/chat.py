"""Chat records of many layouts written in one template, with a mask over what a model should learn.

Data sets store a conversation as a prompt and a response, an instruction and an output, or a list of
messages under various names.  The names and nesting of a record's fields give its fingerprint, and the
fingerprint picks the declared mapping that turns the record into turns.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import batched, chain, combinations, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.batches import text_slices

START, END = "<|im_start|>", "<|im_end|>"
# A control string begins with '<|'.  Inside a text one backslash more stands between these characters.
CONTROL, ESCAPED = r"<(\\*)\|", r"<\\(\\*)\|"


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    Each turn is a role and the fields that make its text, joined by an empty line; a role that begins
    with '@' is read from the field of that name.  With `each`, the fields are those of that list's
    elements.  `optional` fields may be absent; a turn none of whose fields is present is left out.
    `roles` renames roles.
    """

    name: str
    turns: tuple[tuple[str, tuple[str, ...]], ...]
    each: str = ""
    optional: tuple[str, ...] = ()
    roles: dict[str, str] = field(default_factory=dict)

    def fields(self) -> set[str]:
        names = {name for role, texts in self.turns for name in (*texts, *([role[1:]] if role[0] == "@" else []))}
        return names if not self.each else {self.each} | {f"{self.each}[].{name}" for name in names}

    def fingerprints(self) -> Iterator[str]:
        free = self.fields() - {self.each} if self.each else set(self.optional)
        without = [free] if self.each else chain.from_iterable(combinations(free, n) for n in range(len(free) + 1))
        return map(fingerprint, [self.fields(), *(self.fields() - set(absent) for absent in without)])


SHARED_GPT_ROLES = {"human": "user", "gpt": "assistant"}
LAYOUTS = (
    Layout("turn", (("@role", ("text",)),)),
    Layout("prompt", (("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",))), optional=("system", "response")),
    Layout("completion", (("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("question", (("user", ("question",)), ("assistant", ("answer",)))),
    Layout("instruction", (("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))),
           optional=("system", "input")),
    Layout("messages", (("@role", ("content",)),), each="messages"),
    Layout("conversations", (("@from", ("value",)),), each="conversations", roles=SHARED_GPT_ROLES),
)


def fingerprint(paths: set[str]) -> str:
    """Hash of a record's field paths, whatever their order."""
    return sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def field_paths(value, prefix: str = "") -> Iterator[str]:
    """The path of each field in a parsed record; a list's elements have '[]' after the list's path."""
    if isinstance(value, dict):
        for name, inner in value.items():
            yield prefix + name
            yield from field_paths(inner, f"{prefix}{name}." if isinstance(inner, dict) else f"{prefix}{name}")
    elif isinstance(value, list):
        for inner in value:
            yield from field_paths(inner, f"{prefix}[].")


def _text(value) -> str:
    text = "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)
    text.encode()       # half a surrogate pair is no text and raises here
    return text


def turns_of(record, layout: Layout) -> Iterator[tuple[str, str]]:
    """(role, text) of each turn of a parsed record."""
    for item in (record[layout.each] or []) if layout.each else [record]:
        for role, names in layout.turns:
            present = [name for name in names if name in item]
            if present or layout.each:
                role = _text(item.get(role[1:])) if role[0] == "@" else role
                yield layout.roles.get(role, role), "\n\n".join(filter(None, (_text(item[name]) for name in present)))


def canonical_turns(records: DataFrame, record_column: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """One row for each turn of each JSON record: the other columns, layout, part, role and text.

    `part` numbers a record's turns from 0.  Fields that no layout names don't count.  A null role or
    text becomes empty.  A record that is null, isn't JSON or has no known layout gives one row with layout,
    part and role null and the record as its text, so that nothing is lost; an empty list of messages gives no row.
    """
    known = {mark: layout for layout in reversed(layouts) for mark in layout.fingerprints()}
    named = set().union(*(layout.fields() for layout in layouts))
    carried = [c for c in records.columns if c not in (record_column, "layout", "part", "role", "text")]

    def parse(text: str | None) -> list[tuple]:
        try:
            record = json.loads(text or "")
            layout = known.get(fingerprint(named.intersection(field_paths(record)))) if isinstance(record, dict) else None
            if layout:
                return [(layout.name, part, *turn) for part, turn in enumerate(turns_of(record, layout))]
        except (ValueError, TypeError, AttributeError, RecursionError):
            pass        # not JSON, or values where the layout has lists or objects
        return [(None, None, None, text)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "record"):
            found = [(k, *turn) for k, text in enumerate(batch.column("record").to_pylist()) for turn in parse(text)]
            row, layout, part, role, text = zip(*found) if found else ((),) * 5
            rows = batch.take(pa.array(row, pa.int64()))
            yield pa.record_batch([*rows.columns[1:], pa.array(layout, pa.string()), pa.array(part, pa.int32()),
                                   pa.array(role, pa.string()), pa.array(text, pa.string())],
                                  [*carried, "layout", "part", "role", "text"])

    rows = records.select(F.col(record_column).alias("record"), *carried)
    schema = rows.select(*carried, F.lit("").alias("layout"), F.lit(0).alias("part"), F.lit("").alias("role"),
                         F.lit("").alias("text")).schema
    for added in schema.fields:
        added.nullable = True
    return rows.mapInArrow(run, schema)


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"<$1\\|")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "<$1|")


def _replaced(text: Column, *pairs: tuple[str, str]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def formatted_turns(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """`turns` with role and text replaced by `formatted`, and the part of it that a model should learn.

    A conversation's training text is its rows' `formatted` in order.  `loss_start` and `loss_chars`
    mark the characters under the loss mask: the text of `learned_role`, nothing of other turns.
    Control strings in a text or role are escaped, so only the template's own have an effect, and a role
    stays on one line.  Rows without a layout have no formatted text.
    """
    line = _replaced(F.col("role"), ("%", "%25"), ("\n", "%0A"))
    head, text = F.concat(F.lit(START), _escaped(line), F.lit("\n")), _escaped(F.col("text"))
    return turns.withColumns({
        "formatted": F.when(F.col("part").isNotNull(), F.concat(head, text, F.lit(END + "\n"))),
        "loss_start": F.char_length(head),
        "loss_chars": F.when(F.col("role") == learned_role, F.char_length(text)).otherwise(0),
    }).drop("role", "text")


def read_turns(formatted: DataFrame) -> DataFrame:
    """`formatted` with the role and text that it was made from, and `learned`, the text under the mask."""
    body = F.expr(f"substring(formatted, {len(START) + 1}, char_length(formatted) - {len(START) + len(END) + 1})")
    return formatted.withColumns({
        "role": _replaced(_unescaped(F.substring_index(body, "\n", 1)), ("%0A", "\n"), ("%25", "%")),
        "text": _unescaped(F.substring(body, F.instr(body, "\n") + 1, F.char_length("formatted"))),
        "learned": _unescaped(F.expr("substring(formatted, loss_start + 1, loss_chars)")),
    })


def conversation_digests(turns: DataFrame, order: list[str], id_column: str = "conv_id") -> DataFrame:
    """Checksums of each conversation in `turns`, as `read_turns` returns them, to compare it with its source.

    turns_sha256 covers role and text, each with a line break after it; loss_sha256 covers what is under the
    mask.  Turns are taken in `order`, then by role and text.  They are hashed in a stream, so a
    conversation may have any number of them.
    """
    columns = ["id", "role", "text", "learned", "formatted_chars"]
    names = ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in text_slices(batches, "text")
                for row in zip(*(batch.column(c).to_pylist() for c in columns)))

        def digests() -> Iterator[tuple]:
            for conversation, group in groupby(rows, itemgetter(0)):
                whole, masked, n, masked_chars, chars = sha256(), sha256(), 0, 0, 0
                for _, role, text, learned, size in group:
                    whole.update(f"{role}\n{text}\n".encode())
                    masked.update(learned.encode())
                    n, masked_chars, chars = n + 1, masked_chars + len(learned), chars + size
                yield conversation, n, whole.hexdigest(), masked_chars, masked.hexdigest(), chars

        for some in batched(digests(), 4096):
            ids, *values = zip(*some)
            yield pa.record_batch([pa.array(ids, pa.string()), *map(pa.array, values)], names)

    ordered = turns.where(F.col("formatted").isNotNull()).select(
        F.col(id_column).cast("string").alias("id"), *order, "role", "text", "learned",
        F.char_length("formatted").alias("formatted_chars")) \
        .repartition("id").sortWithinPartitions("id", *order, "role", "text")
    found = ordered.select(*columns).mapInArrow(
        run, "id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    return found.withColumn("id", F.col("id").cast(turns.schema[id_column].dataType)).withColumnRenamed("id", id_column)
