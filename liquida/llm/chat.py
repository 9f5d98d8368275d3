"""Chat data of any layout as canonical turns, and turns as one training text with a loss mask.

Sources keep prompts, instructions and messages in different nested columns. The paths of all
fields of a table are hashed to a fingerprint, which selects the declared mapping from that layout
to rows of (conversation, turn, role, text). Everything here is a DataFrame expression.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Each layout: its field paths, and where its turns are. ``rows``: one row per turn. ``list``: an array of
# turns. ``fields``: one column for each role, in order; a turn whose column is null is left out.
LAYOUTS = [
    (["role", "text", "turn"], {"rows": ("turn", "role", "text")}),
    (["messages[].content", "messages[].role"], {"list": ("messages", "role", "content")}),
    (["conversations[].from", "conversations[].value"], {"list": ("conversations", "from", "value")}),
    (["prompt", "response"], {"fields": [("user", ["prompt"]), ("assistant", ["response"])]}),
    (["prompt", "completion"], {"fields": [("user", ["prompt"]), ("assistant", ["completion"])]}),
    (["instruction", "output"], {"fields": [("user", ["instruction"]), ("assistant", ["output"])]}),
    (["input", "instruction", "output"], {"fields": [("user", ["instruction", "input"]), ("assistant", ["output"])]}),
    (["question", "response", "system_prompt"], {"fields": [("system", ["system_prompt"]), ("user", ["question"]), ("assistant", ["response"])]}),
]
# Names that sources give the roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

OPEN, CLOSE = "<turn>", "</turn>"
# In texts, these characters can't start a mark; & comes first when escaping and last when reading.
ESCAPES = [("&", "&amp;"), ("<", "&lt;")]


def field_paths(kind: T.DataType, path: str = "") -> list[str]:
    """The path of every leaf field, in order; ``[]`` marks the items of an array."""
    if isinstance(kind, T.StructType):
        return sorted(p for f in kind for p in field_paths(f.dataType, f"{path}.{f.name}" if path else f.name))
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, path + "[]")
    return [path]


def fingerprint(paths: list[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


MAPPINGS = {fingerprint(paths): mapping for paths, mapping in LAYOUTS}


def canonical_turns(records: DataFrame, key: str, columns: list[str] | None = None) -> DataFrame:
    """``records`` of a declared layout as rows of ``key``, ``turn``, ``role`` and ``text``.

    ``columns`` hold the conversation: all but ``key`` unless given, so name them if there are others.
    An unknown layout is an error. A null text or role counts as empty."""
    held = records.select(*(columns or [c for c in records.columns if c != key]))
    mapping = MAPPINGS.get(fingerprint(field_paths(held.schema)))
    if mapping is None:
        raise ValueError(f"no mapping for the fields {field_paths(held.schema)}")
    if "rows" in mapping:
        turn, role, text = map(F.col, mapping["rows"])
        rows = records.select(key, turn.cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    elif "list" in mapping:
        column, role, text = mapping["list"]
        rows = (records.select(key, F.posexplode(column).alias("turn", "m"))
                .select(key, F.col("turn").cast("long").alias("turn"), F.col("m")[role].alias("role"), F.col("m")[text].alias("text")))
    else:
        given = F.filter(F.array(*[
            F.struct(F.lit(role).alias("role"), F.when(F.coalesce(*fields).isNotNull(), F.concat_ws("\n", *fields)).alias("text"))
            for role, fields in mapping["fields"]]), lambda m: m["text"].isNotNull())
        rows = records.select(key, F.posexplode(given).alias("turn", "m")).select(key, F.col("turn").cast("long").alias("turn"), "m.role", "m.text")
    role = F.coalesce("role", F.lit(""))
    for name, canonical in ROLES.items():
        role = F.when(role == name, canonical).otherwise(role)
    return rows.select(key, "turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def escape(text: Column) -> Column:
    for plain, written in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def format_chats(turns: DataFrame, key: str) -> DataFrame:
    """One row per conversation: ``key``, ``formatted`` and ``loss_spans``.

    Turns stand in order of ``turn`` (null first; ties by role, then text), as mark, role, line feed,
    text and mark. ``loss_spans`` gives the place (from 0) and length, in code points, of each
    assistant text in ``formatted``."""
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit("&#10;"))
    head, body = F.concat(F.lit(OPEN), role, F.lit("\n")), escape(F.col("text"))
    order = Window.partitionBy(key).orderBy("turn", "role", "text")
    written = (turns.withColumn("head", head).withColumn("body", body)
               .withColumn("size", F.length("head") + F.length("body") + len(CLOSE))
               .select(key, F.row_number().over(order).alias("place"), F.concat("head", "body", F.lit(CLOSE)).alias("written"),
                       F.when(F.col("role") == "assistant", F.struct(
                           (F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1))).alias("before"),
                           F.length("head").alias("head"), F.length("body").alias("length"))).alias("loss")))
    pieces = F.array_sort(F.collect_list(F.struct("place", "written", "loss")))
    spans = F.transform(F.filter("pieces", lambda p: p["loss"].isNotNull()), lambda p: F.struct(
        (F.coalesce(p["loss"]["before"], F.lit(0)) + p["loss"]["head"]).cast("int").alias("start"), p["loss"]["length"].alias("length")))
    return (written.groupBy(key).agg(pieces.alias("pieces"))
            .select(key, F.array_join(F.transform("pieces", lambda p: p["written"]), "").alias("formatted"), spans.alias("loss_spans")))


def read_turns(formatted: str | Column) -> Column:
    """The turns written in a formatted text, as an array of ``role`` and ``text``."""
    text = F.col(formatted) if isinstance(formatted, str) else formatted
    parts = F.filter(F.split(text, CLOSE), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        unescape(F.replace(F.substring(F.substring_index(p, "\n", 1), len(OPEN) + 1, F.length(p)), F.lit("&#10;"), F.lit("\n"))).alias("role"),
        unescape(F.substring(p, F.instr(p, "\n") + 1, F.length(p))).alias("text")))


def read_loss(formatted: str, spans: str) -> Column:
    """The text under the loss mask, one span after another."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(F.col(formatted), s["start"] + 1, s["length"]))), "")


def chat_digests(chats: DataFrame, key: str) -> DataFrame:
    """What formatted chats hold, read back from them, to compare with their source:
    ``n_turns``, ``turns_sha256`` (role, line feed, text and line feed of every turn), ``loss_chars``,
    ``loss_sha256`` and ``formatted_chars``."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (chats.select(key, read_turns("formatted").alias("turns"), read_loss("formatted", "loss_spans").alias("loss"), F.length("formatted").alias("n"))
            .select(key, F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), F.col("n").cast("long").alias("formatted_chars")))
