"""Brings chat records of different layouts into one training format.

A record's layout is recognised by a fingerprint: the hash of its nested field
names.  The fingerprint selects a declared mapping from the record's fields to
turns, so a new layout is a new entry in ``LAYOUTS`` and no new code.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.common import free_name, other_columns

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


@dataclass(frozen=True)
class Layout:
    """``example`` has the fields of the layout.  ``turns`` lists a role and
    the path of its text, for records with a field for each turn; ``list_path``
    names a list of turns with a role field and a text field instead."""

    name: str
    example: str
    turns: tuple[tuple[str, str], ...] = ()
    list_path: str = ""
    role_field: str = ""
    text_field: str = ""
    role_names: dict[str, str] = field(default_factory=dict)


LAYOUTS = (
    Layout("messages", '{"messages": [{"role": "", "content": ""}]}',
           list_path="$.messages", role_field="role", text_field="content"),
    Layout("conversations", '{"conversations": [{"from": "", "value": ""}]}',
           list_path="$.conversations", role_field="from", text_field="value",
           role_names={"human": "user", "gpt": "assistant"}),
    Layout("prompt", '{"prompt": "", "completion": ""}',
           turns=(("user", "$.prompt"), ("assistant", "$.completion"))),
    Layout("prompt_response", '{"prompt": "", "response": ""}',
           turns=(("user", "$.prompt"), ("assistant", "$.response"))),
    Layout("instruction", '{"instruction": "", "output": ""}',
           turns=(("user", "$.instruction"), ("assistant", "$.output"))),
    Layout("instruction_input", '{"instruction": "", "input": "", "output": ""}',
           turns=(("system", "$.instruction"), ("user", "$.input"), ("assistant", "$.output"))),
)


def layout_fingerprint(record: Column) -> Column:
    """Hash of a record's nested field names; the types of single values do
    not count, so a null or a number in place of a text changes nothing."""
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), r": [A-Z_]+(\([0-9, ]+\))?(?=[,>])", ""))


def _turns(layout: Layout, record: Column) -> Column:
    if not layout.list_path:
        return F.array(*[F.struct(F.lit(role).alias("role"), F.coalesce(F.variant_get(record, path, "string"), F.lit("")).alias("text"))
                         for role, path in layout.turns])
    listed = F.variant_get(record, layout.list_path,
                           f"array<struct<`{layout.role_field}`: string, `{layout.text_field}`: string>>")

    def turn(x: Column) -> Column:
        role = x[layout.role_field]
        for name, common in layout.role_names.items():
            role = F.when(x[layout.role_field] == name, common).otherwise(role)
        return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(x[layout.text_field], F.lit("")).alias("text"))

    return F.transform(listed, turn)


def escape(text: Column) -> Column:
    """Control strings start with ``<|``.  One backslash more between the two
    characters makes them ordinary text, and can be taken out again."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS, trained_role: str = "assistant") -> DataFrame:
    """``records`` with its JSON column ``record`` replaced by ``layout``,
    ``formatted`` and ``loss_spans``.

    ``formatted`` holds every turn as start mark, role, separator, text and end
    mark.  ``loss_spans`` lists where the texts of ``trained_role`` lie in it,
    as ``start`` (from 0) and ``length`` in characters; an empty text has an
    empty span.

    A missing role or text counts as empty.  A record that is null, no JSON or
    of an unknown layout stays, with all three columns null.  Repeated rows
    are formatted each; an empty table gives an empty table.  Columns of
    ``records`` named like the new ones are replaced.
    """
    kept = other_columns(records, ["record", "layout", "formatted", "loss_spans"])
    found, turns = free_name(records, "record_layout"), free_name(records, "record_turns")
    parsed = records.select(*kept, F.try_parse_json("record").alias("record"))
    marked = parsed.withColumn(found, layout_fingerprint(F.col("record")))
    known = [(x, F.col(found) == layout_fingerprint(F.parse_json(F.lit(x.example)))) for x in layouts]
    pick = lambda value: reduce(lambda chain, x: chain.when(x[1], value(x[0])), known[1:], F.when(known[0][1], value(known[0][0])))
    turned = marked.select(*kept, pick(lambda x: F.lit(x.name)).alias("layout"),
                           pick(lambda x: _turns(x, F.col("record"))).alias(turns))
    safe = turned.withColumn(turns, F.transform(turns, lambda t: F.struct(
        (t["role"] == trained_role).alias("trained"),
        F.concat(F.lit(START), escape(t["role"]), F.lit(SEPARATOR)).alias("head"), escape(t["text"]).alias("text"))))
    empty = F.expr("named_struct('at', 0, 'spans', cast(array() as array<struct<start: int, length: int>>))")

    def add(state: Column, t: Column) -> Column:
        start = state["at"] + F.length(t["head"])
        span = F.array(F.struct(start.alias("start"), F.length(t["text"]).alias("length")))
        return F.struct((start + F.length(t["text"]) + len(END)).alias("at"),
                        F.when(t["trained"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return safe.select(
        *kept, "layout",
        F.array_join(F.transform(turns, lambda t: F.concat(t["head"], t["text"], F.lit(END))), "").alias("formatted"),
        F.aggregate(turns, empty, add)["spans"].alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat, as ``role`` and ``text``."""
    parts = F.split(formatted, r"<\|im_start\|>")

    def turn(part: Column) -> Column:
        head = F.substring_index(part, SEPARATOR, 1)
        at = F.length(head) + len(SEPARATOR)
        return F.struct(unescape(head).alias("role"),
                        unescape(F.substring(part, at + 1, F.length(part) - at - len(END))).alias("text"))

    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, in order."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def chat_digests(records: DataFrame) -> DataFrame:
    """Formats ``records`` (``conv_id``, ``record``) and reads turns and
    trained text back from the result, as counts and digests."""
    read = format_chats(records).select(
        "conv_id", "layout", "formatted", read_turns(F.col("formatted")).alias("turns"),
        trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), digest(said).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"), digest(F.col("trained")).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"), "layout")
