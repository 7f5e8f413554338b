"""Personal data in texts: patterns propose spans, checks confirm them, context scores them.

Everything is a Spark SQL expression over the text column. Positions are code points,
ends exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.common import text_or_empty


@dataclass(frozen=True)
class Kind:
    """How one kind of personal data is found.

    ``hint`` is a cheap condition on text ``t`` without which nothing can match, and
    ``valid`` one on a match ``m``. A valid match scores ``score``, and 0.4 more if a word
    of ``context`` stands within 40 characters before or after it; from 0.5 on it counts.
    Patterns never go back over what they have read (possessive quantifiers, starts only
    where a run starts), so long runs of digits or letters take linear time.
    """

    name: str
    pattern: str
    hint: str
    valid: str
    score: float
    context: str


DIGITS = "t RLIKE '[0-9]'"
# An IBAN's letters count as 10 to 35, its first four characters move to the end, and the
# number must leave 1 when divided by 97.
MOD_97 = """aggregate(split(concat(substring(replace(m, ' ', ''), 5), substring(replace(m, ' ', ''), 1, 4)), ''), 0,
    (r, c) -> CASE WHEN c = '' THEN r WHEN c <= '9' THEN (r * 10 + ascii(c) - 48) % 97
              ELSE (r * 100 + ascii(c) - 55) % 97 END) = 1"""
# Characters of an IBAN by country, with those countries that use the form without being registered.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}


def _iban_pattern() -> str:
    """An IBAN in one piece or in groups of four, as long as its country's are, so that it
    never takes in the word after it."""
    forms = (rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{n // 4 - 1}}}"
             + (rf"\x20?[A-Z0-9]{{{n % 4}}}" if n % 4 else "") for n, countries in IBAN_LENGTHS.items())
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(forms)})(?![A-Za-z0-9])"


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "contains(t, '@')", "true", 0.9, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", DIGITS,
         "forall(split(m, '[.]'), p -> length(ltrim('0', p)) <= 3 AND coalesce(try_cast(ltrim('0', p) AS INT), 0) <= 255)",
         0.6, "ip|address|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", DIGITS,
         "length(translate(m, ' -', '')) BETWEEN 16 AND 19 AND luhn_check(translate(m, ' -', ''))",
         0.8, "card|visa|mastercard|credit|pay"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "contains(t, '+')",
         "length(regexp_replace(m, '[^0-9]', '')) BETWEEN 8 AND 15", 0.6, "phone|tel|call|fax|mobile"),
    Kind("iban", _iban_pattern(), DIGITS, MOD_97, 0.9, "iban|account|bank"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", DIGITS,
         "left(m, 3) NOT IN ('000', '666') AND left(m, 1) <> '9'", 0.3, "ssn|social|security|identity"),
)
LISTED = 0.5
NEAR = 40
# Matches that are read one after another before their list is put aside.
BLOCK = 250


def _spans(kind: Kind) -> Column:
    """All spans of one kind in column ``t``, given its matches and the text between them.

    Matches are read in blocks, since each one that is added copies its list. ``near`` is the end
    of the text read so far. What follows a match is put together from the next pieces, of
    which ``NEAR`` are always enough, since no match is empty.
    """
    between, matches = f"_between_{kind.name}", f"_matches_{kind.name}"
    after = f"""left(array_join(zip_with(slice({between}, a.i + 2, {NEAR}), slice({matches}, a.i + 2, {NEAR}),
        (b, m) -> concat(left(b, {NEAR}), coalesce(m, ''))), ''), {NEAR})"""
    none = "CAST(array() AS ARRAY<STRUCT<kind: STRING, start: INT, end: INT, score: DOUBLE>>)"
    block = f"""
        aggregate(zip_with(slice({between}, k + 1, {BLOCK}), slice({matches}, k + 1, {BLOCK}), (b, m) -> struct(b, m)),
            struct(past.at AS at, past.i AS i, past.near AS near, {none} AS found),
            (a, x) -> struct(
                a.at + length(x.b) + coalesce(length(x.m), 0) AS at,
                a.i + 1 AS i,
                right(concat(a.near, x.b, coalesce(x.m, '')), {NEAR}) AS near,
                CASE WHEN x.m IS NULL OR NOT exists(array(x.m), m -> {kind.valid}) THEN a.found ELSE array_append(a.found, struct(
                    '{kind.name}' AS kind, a.at + length(x.b) AS start, a.at + length(x.b) + length(x.m) AS end,
                    {kind.score}D + CASE WHEN lower(right(concat(a.near, x.b), {NEAR})) RLIKE '{kind.context}'
                        OR lower({after}) RLIKE '{kind.context}' THEN 0.4D ELSE 0D END AS score))
                END AS found),
            a -> struct(a.at AS at, a.i AS i, a.near AS near, array_append(past.found, a.found) AS found))"""
    return F.expr(f"""
        filter(aggregate(sequence(0, size({between}), {BLOCK}),
            struct(0 AS at, 0 AS i, '' AS near, slice(array({none}), 1, 0) AS found),
            (past, k) -> {block}, past -> flatten(past.found)), s -> s.score >= {LISTED}D)""")


def find(docs: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = KINDS, out: str = "spans") -> DataFrame:
    """Add the array ``spans`` (kind, start, end, score), in the order of ``kinds``, then by start.

    Matches of one kind don't overlap, those of different kinds may. A null text has none.
    Other columns stay as they are, whatever their names; only one named as ``out`` is replaced.
    """
    found = docs.select(F.struct(*docs.columns).alias("_row"), text_or_empty(text).alias("t"))
    for k in kinds:
        none = F.array().cast("array<string>")
        found = found.withColumn(f"_matches_{k.name}", F.when(
            F.expr(k.hint), F.regexp_extract_all("t", F.lit(k.pattern), F.lit(0))).otherwise(none))
    for k in kinds:
        found = found.withColumn(f"_between_{k.name}", F.when(
            F.size(f"_matches_{k.name}") > 0, F.split("t", k.pattern, -1)).otherwise(none))
    return found.select(*(F.col("_row").getField(c).alias(c) for c in docs.columns if c != out),
                        F.concat(*map(_spans, kinds)).alias(out))


def redact(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Replace the spans in the text by their kind in square brackets, and drop ``spans``.

    Overlapping spans are replaced together, under the name of the first. Spans are read in blocks,
    each with only its part of the text, since finding a position means reading up to it.
    """
    clean = F.expr(f"""
        aggregate(sequence(0, size({spans}), {BLOCK}),
            struct(0 AS end, CAST(array() AS ARRAY<STRING>) AS parts,
                   array_sort(transform({spans}, s -> struct(s.start AS start, s.end AS end, s.kind AS kind))) AS sorted),
            (past, k) -> aggregate(slice(past.sorted, k + 1, {BLOCK}),
                struct(past.end AS end, '' AS part, substring({text}, past.end + 1, coalesce(
                    try_element_at(slice(past.sorted, k + 1, {BLOCK}), -1).start, 0) - past.end) AS here),
                (a, s) -> struct(
                    greatest(a.end, s.end) AS end,
                    CASE WHEN s.start < a.end THEN a.part ELSE concat(
                        a.part, substring(a.here, a.end - past.end + 1, s.start - a.end), '[', upper(s.kind), ']') END AS part,
                    a.here AS here),
                a -> struct(a.end AS end, array_append(past.parts, a.part) AS parts, past.sorted AS sorted)),
            past -> concat(array_join(past.parts, ''), substring({text}, past.end + 1)))""")
    return docs.withColumn(text, F.when(F.size(spans) > 0, clean).otherwise(F.col(text))).drop(spans)
