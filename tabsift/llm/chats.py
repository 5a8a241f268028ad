"""Chat records of many layouts as one training format.

The nested field names of a record are hashed to a fingerprint, which selects
a declarative mapping to canonical turns. Turns are written between control
strings; the same strings inside texts are escaped, so everything can be read
back. The loss mask covers what the assistant says.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructType

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
SPANS = ArrayType(StructType().add("start", IntegerType()).add("length", IntegerType()))
# The parser refuses texts above this many characters, and much larger records.
PARSED_CHARS = 20_000_000


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _from_messages(r: Column) -> Column:
    return F.transform(r["messages"], lambda m: _turn(m["role"], m["content"]))


def _from_shared(r: Column) -> Column:
    names = {"human": "user", "gpt": "assistant"}
    role = lambda m: F.coalesce(*[F.when(m["from"] == k, v) for k, v in names.items()], m["from"])
    return F.transform(r["conversations"], lambda m: _turn(role(m), m["value"]))


def _from_instruction(r: Column) -> Column:
    return F.array(_turn(F.lit("user"), r["instruction"]), _turn(F.lit("assistant"), r["output"]))


def _from_instruction_with_input(r: Column) -> Column:
    asked = F.concat_ws("\n\n", r["instruction"], F.nullif(r["input"], F.lit("")))
    return F.array(_turn(F.lit("user"), asked), _turn(F.lit("assistant"), r["output"]))


def _from_prompt(r: Column) -> Column:
    return F.array(_turn(F.lit("user"), r["prompt"]), _turn(F.lit("assistant"), r["completion"]))


# Field names of each layout, the type to read it with, and its turns.
LAYOUTS = [
    (
        "OBJECT<messages: ARRAY<OBJECT<content, role>>>",
        "messages array<struct<role:string,content:string>>", _from_messages,
    ),
    (
        "OBJECT<conversations: ARRAY<OBJECT<from, value>>>",
        "conversations array<struct<`from`:string,value:string>>", _from_shared,
    ),
    ("OBJECT<instruction, output>", "instruction string, output string", _from_instruction),
    (
        "OBJECT<input, instruction, output>",
        "instruction string, input string, output string", _from_instruction_with_input,
    ),
    ("OBJECT<completion, prompt>", "prompt string, completion string", _from_prompt),
]


def fingerprint(field_names: str) -> str:
    """The hash that tells a layout."""
    return sha256(field_names.encode()).hexdigest()


LAYOUT_OF = {fingerprint(fields): (schema, mapping) for fields, schema, mapping in LAYOUTS}


def _field_names(kind: DataType) -> str:
    """The nested field names of a column's type, as ``LAYOUTS`` has them."""
    if isinstance(kind, ArrayType):
        return f"ARRAY<{_field_names(kind.elementType)}>"
    if not isinstance(kind, StructType):
        return ""
    inner = {field.name: _field_names(field.dataType) for field in kind}
    return f"OBJECT<{', '.join(f'{name}: {inner[name]}' if inner[name] else name for name in sorted(inner))}>"


def canonical_turns(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Add ``turns``, an array of ``role, text``, to records given as structs of texts or as JSON text.

    The layout is told by a hash of the nested field names: those of the
    column's type, or each JSON record's own; the types of JSON values don't
    matter.
    ``turns`` is null for records that are null or no JSON, or have an unknown
    layout. Null roles and texts become empty. JSON that is too large for the
    parser is an error; structs have no such limit.
    """
    turns = F.lit(None).cast("array<struct<role:string,text:string>>")
    kind = records.schema[record_col].dataType
    if isinstance(kind, StructType):
        record = F.col(record_col)
        _, mapping = LAYOUT_OF.get(fingerprint(_field_names(kind)), (None, lambda _: turns))
        return records.withColumn("turns", F.when(record.isNotNull(), mapping(record)))
    parsed = F.try_parse_json(record_col)
    names = F.regexp_replace(F.schema_of_variant(parsed), r": [A-Z]+(\(\d+,\d+\))?(?=[,>])", "")
    for known, (schema, mapping) in LAYOUT_OF.items():
        turns = F.when(F.sha2(names, 256) == known, mapping(F.from_json(record_col, schema))).otherwise(turns)
    refused = parsed.isNull() & (F.char_length(record_col) > PARSED_CHARS)
    message = F.lit(f"A record of more than {PARSED_CHARS} characters cannot be parsed as JSON")
    return records.withColumn("turns", F.when(refused, F.raise_error(message)).otherwise(turns))


def _escape(text: Column) -> Column:
    """No control string is left in the result, and ``_unescape`` gives the text again."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


@F.pandas_udf(SPANS)
def _trained_spans(turns: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Where the trained texts are, from ``head, text, trained`` of each turn: sizes in characters."""
    for batch in turns:
        found = []
        for row in batch:
            if row is None:
                found.append(None)
                continue
            head, text = (np.array([turn[part] for turn in row], dtype=np.int64) for part in ("head", "text"))
            ends = np.cumsum(head + text + len(TURN_END) + 1)
            starts = ends - text - len(TURN_END) - 1
            found.append([
                {"start": int(start), "length": int(length)}
                for start, length, turn in zip(starts, text, row) if turn["trained"]
            ])
        yield pd.Series(found, index=batch.index, dtype=object)


@F.pandas_udf(StringType())
def _under_mask(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """The stretches of a text that its spans name, as they stand there, joined."""
    for texts, spans in parts:
        yield pd.Series([
            None if text is None or row is None
            else "".join(text[span["start"] : span["start"] + span["length"]] for span in row)
            for text, row in zip(texts, spans)
        ], index=texts.index, dtype=object)


def format_turns(chats: DataFrame) -> DataFrame:
    """Add ``formatted`` and its loss mask ``loss_spans`` to rows with ``turns``.

    The mask is an array of ``start, length`` in characters (code points), one
    for each assistant text. Rows with null turns get null for both.
    """
    heads = F.transform(
        "turns",
        lambda t: F.concat(
            F.lit(TURN_START), F.replace(_escape(t["role"]), F.lit("\n"), F.lit("\\\n")), F.lit("\n")
        ),
    )
    texts = F.transform("turns", lambda t: _escape(t["text"]))
    end = F.lit(TURN_END + "\n")
    written = chats.withColumns({"_heads": heads, "_texts": texts})
    sizes = F.transform(
        F.arrays_zip(F.col("_heads").alias("head"), F.col("_texts").alias("text"), F.col("turns.role").alias("role")),
        lambda t: F.struct(
            F.char_length(t["head"]).alias("head"), F.char_length(t["text"]).alias("text"),
            (t["role"] == TRAINED_ROLE).alias("trained"),
        ),
    )
    return written.withColumns({
        "formatted": F.array_join(F.zip_with("_heads", "_texts", lambda h, t: F.concat(h, t, end)), ""),
        "loss_spans": _trained_spans(sizes),
    }).drop("_heads", "_texts")


def read_turns(formatted: Column | str) -> Column:
    """The turns of a formatted conversation, as they were before formatting."""
    parts = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda _, k: k > 0)
    head = r"(?s)^((?:\\.|[^\\\n])*+)\n(.*)<\|im_end\|>\n$"
    return F.transform(
        parts,
        lambda p: F.struct(
            _unescape(F.regexp_extract(p, head, 1)).alias("role"),
            _unescape(F.regexp_extract(p, head, 2)).alias("text"),
        ),
    )


def read_trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    # Escapes never reach over the end of a text, so the joined texts can be read at once.
    return _unescape(_under_mask(formatted, loss_spans))


def records_of_turns(rows: DataFrame) -> DataFrame:
    """One struct ``record`` for each ``conv_id`` of a table with a row for each turn.

    Turns are in the order of ``turn``; rows with the same number are ordered
    by role and text, and those without one come first. A conversation is one
    text in the end, so its turns meet in one task.
    """
    message = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content")
    )
    messages = F.transform(
        F.array_sort(F.collect_list(message)), lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content"))
    )
    return rows.groupBy("conv_id").agg(F.struct(messages.alias("messages")).alias("record"))


def format_conversations(rows: DataFrame) -> DataFrame:
    """Format a table of turns ``conv_id, turn, role, text``, and read it back.

    One row for each conversation: ``n_turns`` and ``turns_sha256`` of the
    turns read back (role, newline, text, newline for each), ``loss_chars`` and
    ``loss_sha256`` of the text under the loss mask, and ``formatted_chars``.
    """
    written = format_turns(canonical_turns(records_of_turns(rows)))
    read = written.select(
        "conv_id", "formatted", read_turns("formatted").alias("turns"),
        read_trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
