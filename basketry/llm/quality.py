"""Quality rules learned from labelled documents, as one Spark conditional expression.

A decision list is grown by sequential covering: find a conjunction of thresholds that
marks bad documents and hardly any good ones, prune it on rows held back, set aside what
it covers, and go on. The list names the first rule that a document meets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.common import SPACES, stored, text_or_empty

# Labelled documents that a fit looks at; a fixed share of ids, so reruns agree.
FIT_ROWS = 20_000
# Statistics that rules may use, each comparable between short and long texts.
FEATURES = {
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
}


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text column by counts over the whole text; null counts as empty.

    ``n_words`` and ``word_chars`` cover runs of characters other than ASCII white
    space, ``n_symbols`` the characters ``#*$%&|<>``, ``n_lines`` the lines with a word,
    ``n_dup_lines`` those equal to an earlier line, and ``n_repeat_words`` the words that
    lie in a three-word window which occurs more than once. Columns of ``docs`` with these
    names give way to the counts.
    """
    counts = {"n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"}
    kept = [c for c in docs.columns if c != text and c not in counts]
    t = text_or_empty("_text")
    words = docs.select(*kept, F.col(text).alias("_text")).select(
        *kept,
        F.array_remove(F.split(F.translate(t, SPACES[1:], " " * 5), " "), "").alias("_words"),
        F.filter(F.split(t, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "").alias("_lines"),
        F.length(t).alias("_chars"),
        F.regexp_count(t, F.lit(r"[\x20\x09-\x0D]")).alias("_spaces"),
        F.regexp_count(t, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"))
    hashes = words.withColumn("_hashes", F.expr("""
        transform(slice(_words, 1, greatest(size(_words) - 2, 0)),
            (w, i) -> xxhash64(w, _words[i + 1], _words[i + 2]))"""))
    # Windows sorted by hash: equal ones are neighbours. Each keeps the place where it starts.
    # Texts without equal windows, which are most, need no sorting.
    windows = hashes.withColumn("_windows", F.expr("""
        sort_array(transform(CASE WHEN size(array_distinct(_hashes)) < size(_hashes) THEN _hashes
            ELSE slice(_hashes, 1, 0) END, (h, i) -> struct(h AS h, i AS i)))"""))
    starts = windows.withColumn("_starts", F.expr("""
        sort_array(transform(filter(_windows, (w, j) ->
            (j > 0 AND w.h = _windows[greatest(j - 1, 0)].h)
            OR (j < size(_windows) - 1 AND w.h = _windows[least(j + 1, size(_windows) - 1)].h)), w -> w.i))"""))
    repeated = F.expr("""
        aggregate(_starts, struct(-3 AS last, 0 AS total),
            (a, s) -> struct(s AS last, a.total + least(3, s - a.last) AS total), a -> a.total)""")
    return starts.select(
        *kept,
        F.size("_words").cast("long").alias("n_words"),
        (F.col("_chars") - F.col("_spaces")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated.cast("long").alias("n_repeat_words"))


# Fewer than 50 words, or more than half of them in repeated windows.
BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed"


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, columns: dict[str, np.ndarray]) -> np.ndarray:
        values = columns[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"({FEATURES[self.feature]}) {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def learn(columns: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.97,
          max_conditions: int = 4) -> list[Rule]:
    """Decision list for ``bad`` rows. A rule is kept if, on the third of the rows held
    back, at least ``precision`` of what it marks is bad.

    The bad rows of a rule that falls short are no longer sought, and others are still tried.
    Its good rows stay, as later rules must not mark them either.
    """
    held_back = np.arange(len(bad)) % 3 == 2
    left, sought, rules = np.ones(len(bad), bool), bad, []
    while (left & sought & ~held_back).any():
        rule = _grow(columns, bad, left & (sought | ~bad) & ~held_back, max_conditions)
        rule = max((rule[:k] for k in range(1, len(rule) + 1)), default=(),
                   key=lambda r: (_value(columns, bad, left & held_back, r), -len(r)))
        if not rule:
            break
        if _value(columns, bad, left & held_back, rule) < precision:
            sought = sought & ~_covers(columns, rule)
            continue
        rules.append(rule)
        left &= ~_covers(columns, rule)
    return rules


def _covers(columns: dict[str, np.ndarray], rule: Rule) -> np.ndarray:
    return np.logical_and.reduce([c.holds(columns) for c in rule])


def _value(columns: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray, rule: Rule) -> float:
    """Share of bad rows among those the rule marks; 0 if it marks none."""
    hit = _covers(columns, rule) & rows
    return float((hit & bad).sum() / max(hit.sum(), 1))


def _grow(columns: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray, max_conditions: int) -> Rule:
    """Add the condition with the highest information gain until no good row is marked."""
    rule: Rule = ()
    while (rows & ~bad).any() and len(rule) < max_conditions:
        before = np.log2((rows & bad).sum() / rows.sum())
        best, gain = None, 1e-9
        for feature, values in columns.items():
            thresholds = np.unique(np.quantile(values[rows], np.linspace(0, 1, 65)))
            # How many rows, and how many bad ones, lie up to each threshold.
            all_up_to, bad_up_to = (np.cumsum(np.bincount(np.searchsorted(thresholds, values[r]), minlength=len(thresholds)))
                                    for r in (rows, rows & bad))
            for above in (True, False):
                hit, found = (n[-1] - n if above else n for n in (all_up_to, bad_up_to))
                gains = found * (np.log2(np.maximum(found, 1) / np.maximum(hit, 1)) - before)
                at = int(np.argmax(gains))
                if gains[at] > gain:
                    best, gain = Condition(feature, above, float(thresholds[at])), gains[at]
        if best is None:
            break
        rule += (best,)
        rows = rows & best.holds(columns)
    return rule


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "quality",
        max_rows: int = FIT_ROWS) -> list[Rule]:
    """Learn rules from documents labelled 0 (bad) or 1.

    At most ``max_rows`` labels are used, those whose ids hash lowest, so only these
    documents are read closely. Those that fail the fixed limits are set aside: no rule has to
    find them, and their labels would blur what marks the others. No labels, or only good
    ones, give no rules.
    """
    chosen = (labels.where(f"{label} IN (0, 1)").select(id_column, F.col(label).alias("_label"))
              .orderBy(F.xxhash64(id_column), id_column).limit(max_rows))
    labelled = text_statistics(docs.select(id_column, text).join(F.broadcast(chosen), id_column), text)
    rows = labelled.selectExpr(id_column, *(f"CAST({e} AS DOUBLE) AS {f}" for f, e in FEATURES.items()),
                               "_label = 0 AS bad", BASE_FAILED).collect()
    rows = [row[:-1] for row in rows if not row[-1]]
    if not rows:
        return []
    _, *values, bad = map(np.array, zip(*sorted(rows)))
    return learn(dict(zip(FEATURES, values)), bad)


def first_rule(rules: list[Rule]) -> Column:
    """The text of the first rule that a row of statistics meets, or null."""
    found = F.lit(None).cast("string")
    for rule in reversed(rules):
        condition = " AND ".join(map(str, rule))
        found = F.when(F.expr(condition), condition).otherwise(found)
    return found


def judge(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Statistics, ``base_failed``, ``rule`` and ``kept`` for each document.

    The text itself is left out of the result. Documents fail on the fixed limits or on the
    first learned rule they meet. The result is stored: a filter on it reads numbers, where
    otherwise Spark would count the words of a text anew for each use of a statistic.
    """
    return stored(_judged(docs.select(id_column, text), text, fit(docs, labels, id_column, text)))


def keep_good(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that the rules keep, unchanged."""
    whole = docs.select(F.struct(*docs.columns).alias("_row"), F.col(text).alias("_body"))
    # The row number keeps the filter above the statistics. Moved below, it would compute
    # them again for every word.
    judged = _judged(whole, "_body", fit(docs, labels, id_column, text)).withColumn("_n", F.monotonically_increasing_id())
    return judged.where("kept AND _n >= 0").select("_row.*")


def _judged(docs: DataFrame, text: str, rules: list[Rule]) -> DataFrame:
    return text_statistics(docs, text).select("*", F.expr(BASE_FAILED), first_rule(rules).alias(
        "rule")).withColumn("kept", F.expr("NOT base_failed AND rule IS NULL"))
