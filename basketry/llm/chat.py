"""Bring chats of different layouts into one template, with a loss mask.

Records are variants. The nested field paths of a record are hashed, and the hash selects
a declared mapping to turns. Fields that no mapping reads don't count. Everything is a Spark SQL expression.

A turn reads ``### role: text </turn>`` and a line feed. A backslash breaks up each of
these marks where it occurs inside a role or text, and each backslash is doubled, so
the turns can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "ARRAY<STRUCT<role: STRING, text: STRING>>"
# The field paths that tell a layout, in order, and the turns of record ``r``.
LAYOUTS = {
    "turns[].role turns[].text": f"variant_get(r, '$.turns', '{TURNS}')",
    "messages[].content messages[].role": """transform(variant_get(r, '$.messages',
        'ARRAY<STRUCT<role: STRING, content: STRING>>'), m -> struct(m.role AS role, m.content AS text))""",
    "conversations[].from conversations[].value": """transform(variant_get(r, '$.conversations',
        'ARRAY<STRUCT<from: STRING, value: STRING>>'), m -> struct(CASE m.from WHEN 'human' THEN 'user'
        WHEN 'gpt' THEN 'assistant' ELSE m.from END AS role, m.value AS text))""",
    "completion prompt": """array(struct('user' AS role, variant_get(r, '$.prompt', 'STRING') AS text),
        struct('assistant' AS role, variant_get(r, '$.completion', 'STRING') AS text))""",
    "prompt response": """array(struct('user' AS role, variant_get(r, '$.prompt', 'STRING') AS text),
        struct('assistant' AS role, variant_get(r, '$.response', 'STRING') AS text))""",
    "instruction output": """array(struct('user' AS role, variant_get(r, '$.instruction', 'STRING') AS text),
        struct('assistant' AS role, variant_get(r, '$.output', 'STRING') AS text))""",
    "input instruction output": r"""array(struct('user' AS role, concat_ws('\n\n', variant_get(r, '$.instruction',
        'STRING'), nullif(variant_get(r, '$.input', 'STRING'), '')) AS text),
        struct('assistant' AS role, variant_get(r, '$.output', 'STRING') AS text))""",
}


def gather(rows: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """One record per chat from a table with a row per ``turn``, ``role`` and ``text``.

    Turns are put in order; equal turns are ordered by role and text, and repeated rows stay.
    A chat is one record of the result, so its turns must come together.
    """
    turns = F.expr("transform(array_sort(collect_list(struct(turn, role, text))), t -> struct(t.role, t.text))")
    return rows.groupBy(id_column).agg(F.to_variant_object(F.struct(turns.alias("turns"))).alias("record"))


def layout(record: Column, paths: list[str]) -> Column:
    """Those of the field paths that a record has, joined by spaces.

    ``a`` is a field of the record and ``a[].b`` one of the objects that its field ``a`` lists.
    """
    def has(path: str) -> Column:
        field, _, inner = path.partition("[].")
        kind = F.schema_of_variant(F.variant_get(record, f"$.{field}", "variant"))
        return kind.rlike(f"^ARRAY<OBJECT<(.*[ <])?{inner}: ") if inner else kind.isNotNull()

    return F.concat_ws(" ", *(F.when(has(p), F.lit(p)) for p in paths))


def canonical_turns(records: DataFrame, record: str = "record", layouts: dict[str, str] = LAYOUTS) -> DataFrame:
    """Add ``turns`` (role and text, nulls as empty) and drop the record.

    A record of an undeclared layout, or null, has null turns; nothing is dropped. Other columns
    stay as they are, whatever their names; only one named ``turns`` is replaced.
    """
    paths = sorted({p for names in layouts for p in names.split()})
    found = records.select(F.struct(*records.columns).alias("_row"), F.col(record).alias("r"))
    found = found.withColumn("_shape", F.xxhash64(layout(F.col("r"), paths)))
    turns = F.lit(None).cast(TURNS)
    for names, mapping in layouts.items():
        turns = F.when(F.col("_shape") == F.xxhash64(F.lit(names)), F.expr(mapping)).otherwise(turns)
    filled = F.transform(turns, lambda t: F.struct(F.coalesce(t.role, F.lit("")).alias("role"),
                                                   F.coalesce(t.text, F.lit("")).alias("text")))
    return found.select(*(F.col("_row").getField(c).alias(c) for c in records.columns if c not in (record, "turns")),
                        filled.alias("turns"))


def _escape(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(F.replace(doubled, F.lit("</turn>"), F.lit("<\\/turn>")), "#(?=##)", r"#\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def render(chats: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Turn ``turns`` into ``segments``, pieces of the formatted chat with a ``loss`` flag.

    Joined, the pieces are the chat. Only what the learned role says carries loss, not the
    marks around it. Null turns give null segments, no turns an empty chat.
    """
    def pieces(turn: Column) -> Column:
        role = F.replace(_escape(turn.role), F.lit(": "), F.lit(":\\ "))
        return F.array(
            F.struct(F.concat(F.lit("### "), role, F.lit(": ")).alias("text"), F.lit(False).alias("loss")),
            F.struct(_escape(turn.text).alias("text"), (turn.role == learned_role).alias("loss")),
            F.struct(F.lit(" </turn>\n").alias("text"), F.lit(False).alias("loss")))

    return chats.withColumn("segments", F.flatten(F.transform("turns", pieces))).drop("turns")


def formatted(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def read_turns(chat: Column) -> Column:
    """The roles and texts of a formatted chat."""
    def turn(part: Column) -> Column:
        halves = F.split(part, ": ", 2)
        return F.struct(unescape(F.substring(halves[0], 5, 2 ** 31 - 1)).alias("role"), unescape(halves[1]).alias("text"))

    return F.transform(F.filter(F.split(chat, " </turn>\n"), lambda part: part != ""), turn)
