"""How the sources of a corpus differ in their words, language by language.

Tasks index texts in memory: for each term the number of documents that hold it and its
occurrences in each source. A full index leaves as a run sorted by term. Runs are shuffled
by term, merged in order, and terms in too few documents end there. Sources are then
compared pair by pair: what a term adds is known in advance for sources that lack it, so
only terms that both hold are looked at, as corrections.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.common import stored, text_or_empty
from basketry.operators.ranking import rank_within

# Terms consist of letters A to Z, in lower case, and characters beyond ASCII.
_CLEAN = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
# Postings that a task keeps in memory.
POSTINGS = 1_200_000
# Sources of one language whose pairs a task adds up before it sends them.
MATRIX = 1000
# Occurrences added to every term, and what shares are multiplied by.
PRIOR, SCALE = 5, 1_000_000_000
RUN = pa.schema([("lang", pa.string()), ("term", pa.string()), ("source", pa.string()), ("n", pa.int64())])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Postings of texts as runs sorted by term. A null source counts documents."""
    postings: dict[tuple[str, str | None], Counter] = defaultdict(Counter)

    def run() -> Iterator[pa.RecordBatch]:
        tables = [pa.table({"lang": pa.repeat(pa.scalar(lang, pa.string()), len(terms)),
                            "term": pa.array(terms.keys(), pa.binary()).cast(pa.string()),
                            "source": pa.repeat(pa.scalar(source, pa.string()), len(terms)),
                            "n": pa.array(terms.values(), pa.int64())}, RUN)
                  for (lang, source), terms in postings.items() if terms]
        postings.clear()
        if tables:
            whole = pa.concat_tables(tables).combine_chunks()
            yield from whole.take(pc.sort_indices(whole["term"])).to_batches(max_chunksize=50_000)

    for batch in batches:
        for lang, source, text in zip(*(batch[c] for c in ("lang", "source", "text"))):
            terms = text.as_py().encode().translate(_CLEAN).split()
            lang = lang.as_py()
            postings[lang, source.as_py()].update(terms)
            postings[lang, None].update(set(terms))
        if sum(map(len, postings.values())) > POSTINGS:
            yield from run()
    yield from run()


def _merge(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Merge sorted runs: one row for each term and source if enough documents hold the term."""
    def summed(table: pa.Table) -> pa.Table:
        return table.group_by(RUN.names[:3]).aggregate([("n", "sum")]).select([*RUN.names[:3], "n_sum"]).rename_columns(RUN.names)

    def finished(table: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        """The postings of terms in enough documents; most terms of a corpus are too rare."""
        counts = np.where(table["source"].is_null().to_numpy(), table["n"].to_numpy(), 0)
        common = np.add.reduceat(counts, starts) >= least
        kept = np.repeat(common, np.diff(starts, append=len(table)))
        postings = table.filter(pa.array(kept))
        yield from summed(postings.filter(postings["source"].is_valid())).cast(RUN).to_batches()

    rest = RUN.empty_table()
    for batch in batches:
        table = pa.concat_tables([rest, pa.Table.from_batches([batch]).cast(RUN)]).combine_chunks()
        new = [pc.not_equal(table[c].slice(1), table[c].slice(0, len(table) - 1)).to_numpy() for c in ("lang", "term")]
        starts = np.append(0, np.flatnonzero(new[0] | new[1]) + 1)
        # The last term may go on in the next batch.
        if starts[-1]:
            yield from finished(table.slice(0, starts[-1]), starts[:-1])
        rest = summed(table.slice(starts[-1]))
    if len(rest):
        yield from finished(rest, np.array([0]))


def frequencies(docs: DataFrame, least: int) -> DataFrame:
    """Occurrences ``n`` of each term per ``lang`` and ``source``, for terms that at least
    ``least`` documents of the language hold. No column of ``docs`` may be null."""
    return (docs.select("lang", "source", "text").mapInArrow(_index, "lang string, term string, source string, n long")
            .repartition("lang", "term").sortWithinPartitions("lang", "term")
            .mapInArrow(lambda batches: _merge(batches, least), "lang string, term string, source string, n long"))


def _share(n: str, total: str, terms: str) -> str:
    """A term's smoothed share in parts of a thousand million, rounded down, plus one."""
    return (f"1 + ({SCALE}BD * CAST({n} + {PRIOR} AS DECIMAL(19, 0))) div "
            f"CAST(greatest({total} + {PRIOR} * {terms}, 1) AS DECIMAL(19, 0))")


def _corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For two sources that hold a term: how far their real difference is from the sum of
    their differences to a source without it. Summed for each pair before it is sent."""
    totals: dict[str, tuple[dict[str, int], np.ndarray]] = {}

    def sums(lang: str) -> pa.RecordBatch:
        numbers, total = totals.pop(lang)
        names = list(numbers)
        one, other = np.nonzero(np.triu(total[:len(names), :len(names)], 1))
        pairs = [sorted((names[i], names[j])) for i, j in zip(one, other)]
        return pa.record_batch([pa.repeat(lang, len(pairs)), pa.array([p[0] for p in pairs], pa.string()),
                                pa.array([p[1] for p in pairs], pa.string()), pa.array(total[one, other])],
                               ["lang", "source", "other", "correction"])

    for batch in batches:
        for lang, shares in zip(batch["lang"].to_pylist(), batch["shares"]):
            values = shares.values
            p, absent = (values.field(f).to_numpy() for f in ("p", "absent"))
            across = abs(p[:, None] - absent)
            numbers, total = totals.get(lang) or ({}, np.zeros((0, 0), "i8"))
            at = np.array([numbers.setdefault(s, len(numbers)) for s in values.field("source").to_pylist()])
            if len(numbers) > len(total):
                total = np.pad(total, (0, 2 * len(numbers) - len(total)))
            total[at[:, None], at] += abs(p[:, None] - p) - across - across.T + abs(absent[:, None] - absent)
            totals[lang] = numbers, total
            if len(numbers) > MATRIX:
                yield sums(lang)
    for lang in list(totals):
        yield sums(lang)


def audit(docs: DataFrame, least: int = 30, top: int = 50, text: str = "text", lang: str = "lang",
          source: str = "source") -> DataFrame:
    """Compare the term shares of all sources within each language.

    Rows with ``part`` ``pair`` give for each two sources (``item`` is the other one) the sum of
    the differences over all terms in ``value``; those with ``term`` give the ``top`` terms that
    a source has more of than its language. Ranks follow the value, then the item. Null texts,
    languages and sources count as empty. Sources without terms are compared too; in a
    language where no term is in ``least`` documents all pairs differ by 0. No documents give
    no rows. The result grows with the square of the number of sources in a language.
    """
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"))),
                       text_or_empty(text).alias("text"))
    counted = stored(frequencies(docs, least))
    terms = counted.groupBy("lang", "term").agg(F.sum("n").alias("in_lang"))
    whole = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    totals = counted.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = stored(docs.select("lang", "source").distinct().join(whole, "lang", "left").join(totals, ["lang", "source"], "left")
                    .na.fill(0, ["terms", "lang_total", "total"])
                    .withColumn("absent", F.expr(_share("0", "total", "terms"))))
    shares = stored(counted.join(groups, ["lang", "source"]).withColumn("p", F.expr(_share("n", "total", "terms"))))

    more = shares.join(terms, ["lang", "term"]).withColumn("value", F.col("p") - F.expr(_share("in_lang", "lang_total", "terms")))
    telling = rank_within(more.where("value > 0").select("lang", "source", F.col("term").alias("item"), "value"),
                          ["lang", "source"], [F.desc("value"), F.asc("item")], top)

    # What a source's terms add against one that has none of them follows from how many terms
    # have which share.
    levels = (shares.groupBy("lang", "source", "p").agg(F.count("*").alias("terms"))
              .groupBy("lang", "source").agg(F.collect_list(F.struct("p", "terms")).alias("levels"), F.sum("terms").alias("held")))
    one = groups.join(levels, ["lang", "source"], "left").select(
        "lang", "source", "terms", "absent", F.coalesce("levels", F.expr("array()").cast(levels.schema["levels"].dataType)).alias("levels"),
        F.coalesce("held", F.lit(0)).alias("held"))
    other = one.select("lang", *(F.col(c).alias(f"other_{c}") for c in ("source", "absent", "levels", "held"))).withColumnRenamed("other_source", "other")
    both = (shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "absent")).alias("shares"))
            .where("size(shares) > 1").select("lang", F.sort_array("shares").alias("shares"))
            .mapInArrow(_corrections, "lang string, source string, other string, correction long")
            .groupBy("lang", "source", "other").agg(F.sum("correction").alias("correction")))
    against = "aggregate({}, 0L, (sum, level) -> sum + level.terms * abs(level.p - {}))"
    pairs = one.join(other, "lang").where("source < other").join(both, ["lang", "source", "other"], "left").select(
        "lang", "source", "other", F.expr(f"""CASE WHEN terms = 0 THEN 0L ELSE
            {against.format('levels', 'other_absent')} + {against.format('other_levels', 'absent')}
            + (terms - held - other_held) * abs(absent - other_absent) + coalesce(correction, 0L) END""").alias("value"))
    ways = pairs.select("lang", "value", F.explode(F.expr(
        "array(struct(source, other AS item), struct(other AS source, source AS item))")).alias("way")).select("lang", "way.*", "value")
    apart = rank_within(ways, ["lang", "source"], [F.desc("value"), F.asc("item")], None)
    return apart.withColumn("part", F.lit("pair")).unionByName(telling.withColumn("part", F.lit("term"))).select(
        "lang", "source", "part", "item", "value", F.col("rank").cast("int"))
