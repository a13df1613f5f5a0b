"""Chat formatting: bring records of many layouts into one chat template.

A record is a JSON text.  Its schema fingerprint is a hash of its nested field
paths, which picks a declared mapping from that layout to turns (role, text).
Turns are then written between markers, with the ranges a model should learn.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.llm.text import let

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
#: Stands for a line break in a role; no escaped text can hold it.
BREAK = "<|break|>"
#: Larger records cannot be parsed.
MAX_RECORD_BYTES = 128 * 1024 * 1024
TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Listed:
    """Turns in one array of objects, with the fields that hold role and text."""

    array: str
    role: str
    text: str
    names: tuple[tuple[str, str], ...] = ()

    @property
    def paths(self) -> str:
        fields = ", ".join(sorted((self.role, self.text)))
        return f"OBJECT<{self.array}: ARRAY<OBJECT<{fields}>>>"

    def turns(self, record: Column) -> Column:
        kind = f"array<struct<{self.role}:string,{self.text}:string>>"

        def turn(t):
            role = t[self.role]
            named = role
            for theirs, ours in self.names:
                named = F.when(role == theirs, F.lit(ours)).otherwise(named)
            return F.struct(named, t[self.text])

        return F.transform(F.variant_get(record, f"$.{self.array}", kind), turn).cast(TURNS)


@dataclass(frozen=True)
class Fields:
    """One field for each turn, in order, with the role it speaks for."""

    order: tuple[tuple[str, str], ...]

    @property
    def paths(self) -> str:
        return f"OBJECT<{', '.join(sorted(field for field, _ in self.order))}>"

    def turns(self, record: Column) -> Column:
        return F.array(*[F.struct(F.lit(role), F.variant_get(record, f"$.{field}", "string"))
                         for field, role in self.order]).cast(TURNS)


LAYOUTS = (
    Listed("messages", "role", "content"),
    Listed("conversations", "from", "value", (("human", "user"), ("gpt", "assistant"))),
    Fields((("prompt", "user"), ("response", "assistant"))),
    Fields((("instruction", "user"), ("output", "assistant"))),
    Fields((("system", "system"), ("instruction", "user"), ("output", "assistant"))),
)


def field_paths(record: Column) -> Column:
    """The nested field paths of a parsed record as text, names in order and without value types."""
    return F.regexp_replace(F.schema_of_variant(record), r": (?!ARRAY<|OBJECT<)[A-Z]+(\([0-9, ]+\))?", "")


def canonical_turns(record: Column, layouts=LAYOUTS) -> Column:
    """The turns of a parsed record; NULL for a layout without a mapping."""
    def mapped(fingerprint):
        turns = F.lit(None).cast(TURNS)
        for layout in layouts:
            turns = F.when(fingerprint == F.xxhash64(F.lit(layout.paths)), layout.turns(record)).otherwise(turns)
        return turns

    return let(F.xxhash64(field_paths(record)), mapped)


def escape(text: Column) -> Column:
    """Text in which no control string can start: ``<|`` gets a backslash, ``<\\|`` a further one, and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def parsed_record(text: Column) -> Column:
    """A JSON text as a variant, whatever the length of its strings; NULL if it is no JSON.

    One that fails and is too large to be parsed at all raises an error, so that no conversation is lost unseen.
    """
    parsed = F.from_json(text, "variant", {"maxStringLen": str(2 ** 31 - 1)})
    too_large = F.raise_error(F.lit(f"a chat record has more than {MAX_RECORD_BYTES} bytes")).cast("variant")
    return F.when(parsed.isNull() & (F.octet_length(text) > MAX_RECORD_BYTES), too_large).otherwise(parsed)


def format_chats(records: DataFrame, id_column: str, json_column: str, layouts=LAYOUTS) -> DataFrame:
    """Rows (id, fingerprint, formatted, loss_spans), one per record.

    ``loss_spans`` are the ranges (start, length), in UTF-8 bytes of
    ``formatted``, of what assistants say.  Missing roles and texts count as
    empty.  A record that is no JSON, or of an unknown layout, keeps its row
    with NULL in place of the text, and its fingerprint tells which mapping to add.
    One of more than :data:`MAX_RECORD_BYTES` that cannot be parsed is an error.
    """
    parsed = records.select(F.col(id_column), parsed_record(F.col(json_column)).alias("record"))
    turns = parsed.select(id_column, F.xxhash64(field_paths(F.col("record"))).alias("fingerprint"),
                          canonical_turns(F.col("record"), layouts).alias("turns"))

    def written(t):
        role, text = F.coalesce(t["role"], F.lit("")), F.coalesce(t["text"], F.lit(""))
        head = F.concat(F.lit(OPEN), F.replace(escape(role), F.lit("\n"), F.lit(BREAK)), F.lit("\n"))
        return F.struct(head.alias("head"), escape(text).alias("body"), (role == "assistant").alias("learn"))

    parts = turns.select(id_column, "fingerprint", F.transform("turns", written).alias("parts"))
    whole = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(CLOSE))), "")

    def step(state, p):
        start = state["at"] + F.octet_length(p["head"])
        size = F.octet_length(p["body"])
        span = F.array(F.struct(start, size)).cast("array<struct<start:int,length:int>>")
        return F.struct((start + size + len(CLOSE)).alias("at"),
                        F.when(p["learn"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return parts.select(id_column, "fingerprint", whole.alias("formatted"),
                        F.aggregate("parts", first, step, lambda s: s["spans"]).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted chat, with texts as they were before escaping."""
    parts = F.split(formatted, OPEN.replace("|", r"\|"))

    def turn(part):
        role = F.substring_index(part, "\n", 1)
        return F.struct(unescape(F.replace(role, F.lit(BREAK), F.lit("\n"))), unescape(F.substring(
            part, F.length(role) + 2, F.length(part) - F.length(role) - 1 - len(CLOSE)))).cast("struct<role:string,text:string>")

    return F.transform(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """The unescaped text under the loss mask, one range after the other."""
    return let(F.encode(formatted, "UTF-8"), lambda raw: F.array_join(F.transform(
        loss_spans, lambda s: unescape(F.decode(F.substring(raw, s["start"] + 1, s["length"]), "UTF-8"))), ""))


def chat_digests(formatted: DataFrame, id_column: str) -> DataFrame:
    """What can be read back from formatted chats: turns, learned text and sizes, as digests."""
    read = formatted.select(id_column, "formatted", read_turns(F.col("formatted")).alias("turns"),
                            learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(id_column, F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"),
                       F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
