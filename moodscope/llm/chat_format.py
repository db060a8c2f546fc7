"""Chat conversations from differently laid out tables in one training format.

Exports of chat data name and nest their fields differently: one row per turn,
a list of messages, a prompt with its response, an instruction with its output.
The field paths of a table are hashed, and the hash selects the declared mapping
from that layout to turns. Turns are then written in one template that marks
where they begin and end, with a mask of the text that a model should learn.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def _turns(*pairs: tuple[str, str]) -> str:
    """SQL for an array of turns from pairs of SQL for a role and a text."""
    return "array(" + ", ".join(f"named_struct('role', {role}, 'text', {text})" for role, text in pairs) + ")"


def _messages(column: str, role: str, text: str) -> str:
    return f"transform({column}, m -> named_struct('role', {role}, 'text', m.{text}))"


_SHARED_ROLE = "case m.`from` when 'human' then 'user' when 'gpt' then 'assistant' else m.`from` end"
_TASK = "concat_ws('\\n\\n', instruction, nullif(input, ''))"

# Field paths of each known layout, and how its rows become turns.
LAYOUTS = {
    ("role", "text"): _turns(("role", "text")),
    ("content", "role"): _turns(("role", "content")),
    ("prompt", "response"): _turns(("'user'", "prompt"), ("'assistant'", "response")),
    ("completion", "prompt"): _turns(("'user'", "prompt"), ("'assistant'", "completion")),
    ("prompt", "response", "system"): _turns(("'system'", "system"), ("'user'", "prompt"), ("'assistant'", "response")),
    ("answer", "question"): _turns(("'user'", "question"), ("'assistant'", "answer")),
    ("instruction", "output"): _turns(("'user'", "instruction"), ("'assistant'", "output")),
    ("input", "instruction", "output"): _turns(("'user'", _TASK), ("'assistant'", "output")),
    ("messages.content", "messages.role"): _messages("messages", "m.role", "content"),
    ("conversations.from", "conversations.value"): _messages("conversations", _SHARED_ROLE, "value"),
}
LAYOUT_FIELDS = {path.split(".")[0] for paths in LAYOUTS for path in paths}


def field_paths(kind: T.DataType, path: str = "") -> list[str]:
    """Dotted paths of all fields that hold values, through structs and arrays."""
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, path)
    if isinstance(kind, T.StructType):
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{path}.{f.name}" if path else f.name)]
    return [path]


def fingerprint(paths) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


MAPPINGS = {fingerprint(paths): turns for paths, turns in LAYOUTS.items()}


def canonical_turns(records: DataFrame, id_column: str = "conv_id", order_column: str | None = None) -> DataFrame:
    """``conv_id, row_order, position, role, text``: one row per turn.

    Columns whose names occur in no layout are ignored. A table whose other
    columns match no declared layout is refused. A record without messages has
    no turns; NULL roles and texts become empty.
    """
    ignored = {id_column, order_column}
    known = [f for f in records.schema.fields if f.name in LAYOUT_FIELDS - ignored]
    paths = field_paths(T.StructType(known))
    mapping = MAPPINGS.get(fingerprint(paths))
    if mapping is None:
        raise ValueError(f"no layout has the fields {', '.join(sorted(paths)) or '(none)'}")
    order = F.col(order_column).cast("bigint") if order_column else F.lit(None).cast("bigint")
    turns = records.select(
        F.col(id_column).alias("conv_id"), order.alias("row_order"), F.posexplode(F.expr(mapping)).alias("position", "turn")
    )
    return turns.select("conv_id", "row_order", "position",
                        *[F.coalesce(f"turn.{name}", F.lit("")).alias(name) for name in ("role", "text")])


def escape(text: Column) -> Column:
    """Double the bar after every ``<``, so that no text can contain a control string."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_chats(tables: list[DataFrame]) -> DataFrame:
    """``conv_id, formatted, learned`` for every conversation in ``tables``.

    ``tables`` come from :func:`canonical_turns`. A turn is written as
    ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a line break.
    ``learned`` lists the start and length, in characters, of each assistant
    text: the loss mask. Turns are ordered by their row's order (NULL first),
    then their position; ties go by role and text, and repeated turns all stay.
    Rows without an id form one conversation.
    """
    turns = reduce(DataFrame.unionByName, tables)
    head = F.concat(F.lit(START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit("<|n|>")), F.lit("\n"))
    written = turns.withColumns({"head": head, "body": escape(F.col("text"))})
    # Where each turn starts: a running sum, so that a long conversation costs no more for each turn.
    before = Window.partitionBy("conv_id").orderBy("row_order", "position", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("head") + F.length("body") + len(END) + 1
    placed = written.withColumn("start", F.coalesce(F.sum(size).over(before), F.lit(0)).cast("int"))
    turn = F.struct("row_order", "position", "role", "text", "start", "head", "body")
    chats = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    learned = F.transform(F.filter("turns", lambda t: t["role"] == LEARNED_ROLE), lambda t: F.struct(
        (t["start"] + F.length(t["head"])).alias("start"), F.length(t["body"]).alias("length")))
    lines = F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END + "\n")))
    return chats.select("conv_id", F.array_join(lines, "").alias("formatted"), learned.alias("learned"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    parts = F.split(formatted, r"<\|im_end\|>\n")
    parts = F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))
    return F.transform(parts, lambda part: F.struct(
        unescape(F.replace(F.substring_index(F.substr(part, F.lit(len(START) + 1)), "\n", 1), F.lit("<|n|>"), F.lit("\n"))).alias("role"),
        unescape(F.substr(part, F.instr(part, "\n") + 1)).alias("text"),
    ))


def read_learned(formatted: Column, learned: Column) -> Column:
    """All text under the loss mask, as it was before it was escaped.

    Spans are cut from four bytes per character, where any place is reached at once.
    """

    def under_mask(units: Column) -> Column:
        spans = F.transform(learned, lambda s: F.decode(F.substr(units, 4 * s["start"] + 1, 4 * s["length"]), "UTF-32"))
        return F.array_join(F.transform(spans, unescape), "")

    # A lambda's argument is computed once, not once for every span.
    return F.get(F.transform(F.array(F.encode(formatted, "UTF-32")), under_mask), F.lit(0))


def digest_chats(chats: DataFrame) -> DataFrame:
    """Per conversation the number of turns, the size of the formatted text, and
    digests of the turns and of the learned text, all read back from the format."""
    back = chats.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                        read_learned(F.col("formatted"), F.col("learned")).alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
