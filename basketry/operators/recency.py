"""Recency strategy: score the catalog from a shopper's recent category and
brand affinity.

For user u with recent categories C (weights Wc) and brands B (weights Wb):

    raw(p) = 0.30 ln(1 + Wc[cat p]) + 0.25 ln(1 + Wb[brand p])
           + 0.10 * #{c in C : c != cat p} + 0.065 * #{b in B : b != brand p}
           + 0.065 + 0.2

which is ``base(u) + a(cat p) + b(brand p)`` with
``base = 0.10 |C| + 0.065 |B| + 0.265``, ``a(c) = 0.30 ln(1 + Wc) - 0.10`` for
c in C (else 0) and ``b(x) = 0.25 ln(1 + Wb) - 0.065`` for x in B (else 0).

The score depends on a product only through its (category, brand) cell, so
users are never crossed with the catalog. Per user:

* cells touching C or B are scored in blocks of users, and only the best of them
  become rows, which are expanded into their lowest free product ids;
* every other product scores exactly ``base``; the lowest free ids of that
  class are found in a prefix of the id-ordered catalog that doubles until
  it holds enough of them.

The cost per user is bounded by the number of cells sharing a category or
brand with the user, plus the list size.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.config import (BRAND_AFFINITY, CATEGORY_AFFINITY, DECAY_RATE, NOVELTY_BONUS,
                             NOVELTY_WINDOW, OTHER_BRAND_TERM, OTHER_CATEGORY_TERM,
                             PRODUCT_TERM, RECENCY_WINDOW)
from basketry.functions.expressions import score_key
from basketry.operators.events import affinity_from_decayed, recent_interactions, time_decay
from basketry.operators.ranking import dense_positions, first_free_ranks, rank_within
from basketry.session import materialize

INITIAL_PREFIX = 64
# Users whose cells one task ranks, and scores of cells that it holds at once.
BLOCK_USERS, SCORES_AT_ONCE = 20_000, 2_000_000
# Cells this close to the last place are kept, so that rounding decides nothing here.
SLACK = 2e-9


@dataclass
class CatalogLayout:
    """Products grouped into (category, brand) cells.

    ``products``: product_id, category, brand, cell_id, cell_rank (1-based id
    order inside the cell), gpos (1-based id order in the whole catalog).
    ``cells``: cell_id, category, brand, size. ``size``: catalog rows.
    """
    products: DataFrame
    cells: DataFrame
    size: int


def catalog_layout(products: DataFrame) -> CatalogLayout:
    p = products.select("product_id", "category", "brand")
    # A cell is named by its lowest product id: unique, numeric and repeatable.
    cells = p.groupBy("category", "brand").agg(F.count(F.lit(1)).alias("size"),
                                               F.min("product_id").alias("cell_id"))
    cell_of = cells.select("cell_id", F.col("category").alias("_c"), F.col("brand").alias("_b"))
    placed = p.join(cell_of, p.category.eqNullSafe(cell_of._c) & p.brand.eqNullSafe(cell_of._b)) \
              .drop("_c", "_b")
    placed = placed.withColumn(
        "cell_rank", F.row_number().over(Window.partitionBy("cell_id").orderBy("product_id")))
    placed = materialize(dense_positions(placed, ["product_id"], out="gpos", base=1))
    cells = materialize(cells)
    size = placed.count()
    return CatalogLayout(placed, cells, size)


def affinity_terms(affinity: DataFrame, category_coef: float = CATEGORY_AFFINITY,
                   brand_coef: float = BRAND_AFFINITY, other_category: float = OTHER_CATEGORY_TERM,
                   other_brand: float = OTHER_BRAND_TERM):
    """Split affinity rows into per-user category terms a(c) and brand terms b(x)
    and count |C|, |B| per user."""
    cat = affinity.where(F.col("dimension") == "category").select(
        "user_id", F.col("value").alias("category"),
        (F.lit(category_coef) * F.log1p("weight") - F.lit(other_category)).alias("a"))
    brand = affinity.where(F.col("dimension") == "brand").select(
        "user_id", F.col("value").alias("brand"),
        (F.lit(brand_coef) * F.log1p("weight") - F.lit(other_brand)).alias("b"))
    counts = affinity.groupBy("user_id").agg(
        F.count(F.when(F.col("dimension") == "category", 1)).alias("n_cat"),
        F.count(F.when(F.col("dimension") == "brand", 1)).alias("n_brand"))
    return cat, brand, counts


def named_lists(rows: DataFrame, names: str, name: str, value: str, values: str | None = None) -> DataFrame:
    """Per user the list ``names`` of the column ``name`` and beside it that of ``value``."""
    return rows.groupBy("user_id").agg(F.collect_list(F.struct(name, value)).alias("_l")).select(
        "user_id", F.col("_l")[name].alias(names), F.col("_l")[value].alias(values or value))


def relevant_cells(layout: CatalogLayout, cat: DataFrame, brand: DataFrame, base: DataFrame) -> DataFrame:
    """(user_id, cell_id, size, raw) for every cell sharing a category or a brand with the user."""
    cells = layout.cells
    by_cat = cat.join(cells.drop("brand"), "category").select(
        "user_id", "cell_id", "size", "a", F.lit(0.0).alias("b"))
    by_brand = brand.join(cells.drop("category"), "brand").select(
        "user_id", "cell_id", "size", F.lit(0.0).alias("a"), "b")
    rel = (by_cat.unionByName(by_brand)
           .groupBy("user_id", "cell_id")
           .agg(F.max("size").alias("size"), F.sum("a").alias("a"), F.sum("b").alias("b")))
    return rel.join(base, "user_id").select(
        "user_id", "cell_id", "size", (F.col("base") + F.col("a") + F.col("b")).alias("raw"))


def best_cells(layout: CatalogLayout, terms: DataFrame, k: int, margin: float = SLACK, untouched: bool = False) -> DataFrame:
    """(user_id, cell_id, size, raw) of each user's best cells that hold ``k`` free products
    together, and of all cells within ``margin`` of the last of them.

    ``terms`` has per user ``base``, the lists ``categories`` and ``a``, ``brands`` and ``b``, and
    the excluded products of cells as the lists ``taken_cells`` and ``taken``. Cells that share
    neither category nor brand with the user count only if ``untouched``. One more row per
    user, without a cell, has the largest score over the whole catalog.
    """
    blocks = 8 + terms.count() // BLOCK_USERS
    users = terms.select(F.pmod(F.xxhash64("user_id"), F.lit(blocks)).alias("block"), "user_id", "base", "categories", "a",
                         "brands", "b", "taken_cells", "taken")
    cells = layout.cells.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
                                "cell_id", "category", "brand", "size")
    size = layout.size

    def rank(users: pa.Table, cells: pa.Table) -> pa.Table:
        return _ranked_cells(users, cells, size, k, margin, untouched)

    return (users.repartition(2 * blocks, "block").groupBy("block").cogroup(cells.repartition(2 * blocks, "block").groupBy("block"))
            .applyInArrow(rank, "user_id long, cell_id long, size long, raw double"))


def _spread(users: pa.Table, names: str, values: str, known: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lists of named values as a matrix of users by ``known`` names, and where it has values."""
    lists = users[names].combine_chunks()
    rows = np.repeat(np.arange(len(users)), pc.fill_null(lists.value_lengths(), 0).to_numpy(zero_copy_only=False))
    at = pc.fill_null(pc.index_in(lists.flatten(), value_set=known), -1).to_numpy(zero_copy_only=False)
    found = at >= 0
    matrix, has = np.zeros((len(users), len(known))), np.zeros((len(users), len(known)), bool)
    matrix[rows[found], at[found]] = users[values].combine_chunks().flatten().to_numpy(zero_copy_only=False)[found]
    has[rows[found], at[found]] = True
    return matrix, has


def _ranked_cells(users: pa.Table, cells: pa.Table, catalog: int, k: int, margin: float, untouched: bool) -> pa.Table:
    schema = pa.schema([("user_id", pa.int64()), ("cell_id", pa.int64()), ("size", pa.int64()), ("raw", pa.float64())])
    tables = [schema.empty_table()]
    if not len(cells):
        return tables[0]
    ids, sizes = cells["cell_id"].to_numpy(), cells["size"].to_numpy()
    kinds = [(cells[c].combine_chunks().unique(), c) for c in ("category", "brand")]
    (categories, of_category), (brands, of_brand) = (
        (known, pc.index_in(cells[c].combine_chunks(), value_set=known).to_numpy(zero_copy_only=False)) for known, c in kinds)
    step = max(1, SCORES_AT_ONCE // len(ids))
    for start in range(0, len(users), step):
        part = users.slice(start, step).combine_chunks()
        (a, in_category), (b, in_brand) = _spread(part, "categories", "a", categories), _spread(part, "brands", "b", brands)
        base = part["base"].to_numpy()
        raw = base[:, None] + a[:, of_category] + b[:, of_brand]
        near = in_category[:, of_category] | in_brand[:, of_brand] | untouched
        taken, _ = _spread(part, "taken_cells", "taken", cells["cell_id"].combine_chunks())
        free = np.where(near, sizes - taken, 0)
        open_ = np.where(free > 0, raw, -np.inf)
        order = np.argsort(-open_, axis=1)
        covered = np.cumsum(np.take_along_axis(np.minimum(free, k), order, 1), axis=1)
        last = np.take_along_axis(order, np.argmax(covered >= k, axis=1)[:, None], 1)
        least = np.where(covered[:, -1:] >= k, np.take_along_axis(open_, last, 1), -np.inf)
        if untouched:  # A small catalog may hold fewer than k products.
            least = np.where(np.isfinite(least), least, open_.min(axis=1, keepdims=True))
        row, cell = np.nonzero((open_ >= least - margin) & (free > 0))
        user_ids = part["user_id"].to_numpy()
        tables.append(pa.table([user_ids[row], ids[cell], sizes[cell], raw[row, cell]], schema))
        top = np.where(near, raw, -np.inf).max(axis=1)
        top = np.where((near * sizes).sum(axis=1) < catalog, np.maximum(top, base), top)
        tables.append(pa.table([user_ids, pa.nulls(len(part), pa.int64()), pa.nulls(len(part), pa.int64()), top], schema))
    return pa.concat_tables(tables)


def _excluded_in_layout(layout: CatalogLayout, exclude: DataFrame | None) -> DataFrame | None:
    if exclude is None or "gpos" in exclude.columns:
        return exclude
    return exclude.select("user_id", "product_id").distinct().join(
        layout.products.select("product_id", "cell_id", "cell_rank", "gpos"), "product_id")


def best_free_products(layout: CatalogLayout, cells: DataFrame, base: DataFrame,
                       exclude: DataFrame | None, k: int, all_cells=None) -> DataFrame:
    """Exact top-k (user_id, product_id, raw) among products not in ``exclude``.

    ``cells`` are the user's relevant cells with their raw score; every other
    product scores the user's ``base``. Ties go to the lower product id. If ``cells`` has only
    the best ones, ``all_cells(users)`` gives all relevant cells of some users.
    """
    ex = _excluded_in_layout(layout, exclude)
    if ex is not None and ex is not exclude:
        ex = materialize(ex)
    rel = cells
    if ex is not None:
        ex_count = ex.groupBy("user_id", "cell_id").agg(F.count(F.lit(1)).alias("_x"))
        rel = rel.join(ex_count, ["user_id", "cell_id"], "left") \
                 .withColumn("free", F.col("size") - F.coalesce("_x", F.lit(0))).drop("_x")
    else:
        rel = rel.withColumn("free", F.col("size"))
    rel = rel.where(F.col("free") > 0)
    # Keep the best cells until k products are covered, plus cells tied with the last one.
    take = F.least(F.col("free"), F.lit(k))
    w = Window.partitionBy("user_id").orderBy(score_key("raw").desc(), F.col("cell_id"))
    rel = rel.withColumn("_cum", F.sum(take).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    cutoff = (rel.where(F.col("_cum") - take < k).groupBy("user_id")
              .agg(F.min(score_key("raw")).alias("_cut")))
    kept = rel.join(cutoff, "user_id").where(score_key("raw") >= F.col("_cut"))
    needs = materialize(kept.select("user_id", "cell_id", "raw", F.lit(k).alias("need"), "size"))
    excluded = (ex.select("user_id", "cell_id", F.col("cell_rank").alias("rank"))
                if ex is not None else None)
    slots = first_free_ranks(needs, excluded, ["user_id", "cell_id"])
    from_cells = (slots.join(needs.select("user_id", "cell_id", "raw"), ["user_id", "cell_id"])
                  .join(layout.products.select("cell_id", F.col("cell_rank").alias("position"), "product_id"),
                        ["cell_id", "position"])
                  .select("user_id", "product_id", "raw"))
    # Products outside the relevant cells all score the user's base. They can
    # only enter the list when fewer than k free products score above it.
    above = (rel.join(base, "user_id").where(score_key("raw") > score_key("base"))
             .groupBy("user_id").agg(F.sum(take).alias("_covered"))
             .where(F.col("_covered") >= k).select("user_id"))
    needy = materialize(base.join(above, "user_id", "left_anti"))
    theirs = all_cells(needy) if all_cells else cells.join(needy.select("user_id"), "user_id", "left_semi")
    default = _best_default(layout, materialize(theirs), needy, ex, k)
    ranked = rank_within(from_cells.unionByName(default), ["user_id"],
                         [score_key("raw").desc(), F.col("product_id")], k)
    return materialize(ranked.select("user_id", "product_id", "raw"))


def lowest_free_products(layout: CatalogLayout, pending: DataFrame, blocked, k_col: str = "need"
                         ) -> DataFrame:
    """The lowest-id catalog products per user that ``blocked`` does not block.

    ``pending``: (user_id, need, ...); ``blocked(m)`` returns (user_id, gpos)
    rows of blocked products among the first ``m`` catalog positions. A prefix
    of the id-ordered catalog is searched and doubled for the users it has not
    yet satisfied, up to the whole catalog, so the work per user stays
    proportional to what it blocks near the front of the catalog.
    Returns (user_id, product_id, slot) plus the extra columns of ``pending``.
    """
    products = layout.products.select("product_id", "gpos")
    found = None
    need_max = pending.agg(F.max(k_col)).first()[0]
    prefix = max(INITIAL_PREFIX, 2 * int(need_max or 0))
    while True:
        m = min(prefix, layout.size) if need_max is not None else 0
        needs = pending.select("user_id", F.col(k_col).alias("need"), F.lit(m).alias("size"))
        slots = first_free_ranks(needs, blocked(m).withColumnRenamed("gpos", "rank"), ["user_id"])
        got = (slots.join(products, slots.position == products.gpos)
               .join(pending.drop(k_col), "user_id")
               .drop("position", "gpos"))
        if m >= layout.size or need_max is None:
            found = got if found is None else found.unionByName(got)
            break
        counts = slots.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
        satisfied = (counts.join(pending.select("user_id", k_col), "user_id")
                     .where(F.col("_n") >= F.col(k_col)).select("user_id"))
        done = got.join(satisfied, "user_id", "left_semi")
        found = materialize(done if found is None else found.unionByName(done))
        pending = materialize(pending.join(satisfied, "user_id", "left_anti"))
        if pending.isEmpty():
            break
        prefix *= 2
    return found


def _best_default(layout: CatalogLayout, cells: DataFrame, base: DataFrame,
                  ex: DataFrame | None, k: int) -> DataFrame:
    """Lowest k free product ids outside the user's relevant cells, at score base."""
    products = layout.products.select("cell_id", "gpos")

    def blocked(m: int) -> DataFrame:
        head = products.where(F.col("gpos") <= m)
        rows = cells.select("user_id", "cell_id").join(head, "cell_id").select("user_id", "gpos")
        if ex is not None:
            rows = rows.unionByName(ex.where(F.col("gpos") <= m).select("user_id", "gpos"))
        return rows

    pending = materialize(base.select("user_id", F.col("base").alias("raw"), F.lit(k).alias("need")))
    return lowest_free_products(layout, pending, blocked).select("user_id", "product_id", "raw")


def recency_candidates(layout: CatalogLayout, affinity: DataFrame, users: DataFrame,
                       exclude: DataFrame | None, k: int) -> DataFrame:
    """Normalised recency scores (user_id, product_id, score) of each user's k best
    products outside ``exclude``; normalisation is over the whole catalog."""
    cat, brand, counts = affinity_terms(affinity)
    base = (users.select("user_id").distinct()
            .join(counts, "user_id", "left")
            .select("user_id", (F.lit(OTHER_CATEGORY_TERM) * F.coalesce("n_cat", F.lit(0))
                                + F.lit(OTHER_BRAND_TERM) * F.coalesce("n_brand", F.lit(0))
                                + F.lit(PRODUCT_TERM + NOVELTY_BONUS)).alias("base")))
    base = materialize(base)
    ex = None if exclude is None else materialize(_excluded_in_layout(layout, exclude))
    terms = base.join(named_lists(cat, "categories", "category", "a"), "user_id", "left").join(
        named_lists(brand, "brands", "brand", "b"), "user_id", "left")
    if ex is None:
        terms = terms.select("*", F.lit(None).cast("array<bigint>").alias("taken_cells"), F.lit(None).cast("array<bigint>").alias("taken"))
    else:
        counts = ex.groupBy("user_id", "cell_id").agg(F.count(F.lit(1)).alias("n"))
        terms = terms.join(named_lists(counts, "taken_cells", "cell_id", "n", "taken"), "user_id", "left")
    ranked = materialize(best_cells(layout, materialize(terms), k))

    def all_cells(users: DataFrame) -> DataFrame:
        few = users.select("user_id")
        return relevant_cells(layout, cat.join(few, "user_id", "left_semi"), brand.join(few, "user_id", "left_semi"), base)

    best = best_free_products(layout, ranked.where("cell_id IS NOT NULL"), base, ex, k, all_cells)
    top = ranked.where("cell_id IS NULL").select("user_id", F.col("raw").alias("max_raw"))
    return best.join(top, "user_id").select("user_id", "product_id",
                                            (F.col("raw") / F.col("max_raw")).alias("score"))


def recency_scores(layout: CatalogLayout, interactions: DataFrame, products: DataFrame,
                   warm_users: DataFrame, as_of=None, k: int = 20,
                   window: timedelta = RECENCY_WINDOW) -> DataFrame:
    """Each warm user's k best catalog products by recency score."""
    affinity = affinity_from_decayed(time_decay(interactions, as_of, window), products)
    scores = recency_candidates(layout, affinity.join(warm_users, "user_id", "left_semi"),
                                warm_users, None, k)
    ranked = rank_within(scores, ["user_id"], [score_key("score").desc(), F.col("product_id")], k)
    return ranked.select("user_id", F.col("rank").cast("int"), "product_id", "score")


def recency_scores_novelty(layout: CatalogLayout, interactions: DataFrame, products: DataFrame,
                           as_of=None, k: int = 20, window: timedelta = NOVELTY_WINDOW,
                           rate: float = DECAY_RATE) -> DataFrame:
    """Older recency formula: short window, true exponential decay, and the 0.2
    bonus only for products the user did not touch in the window."""
    decayed = time_decay(interactions, as_of, window, decay="exponential", rate=rate)
    affinity = affinity_from_decayed(decayed, products)
    users = recent_interactions(interactions, as_of, window).select("user_id").distinct()
    touched = recent_interactions(interactions, as_of, window).select("user_id", "product_id").distinct()
    cat, brand, counts = affinity_terms(affinity)
    base = (users.join(counts, "user_id", "left")
            .select("user_id", (F.lit(OTHER_CATEGORY_TERM) * F.coalesce("n_cat", F.lit(0))
                                + F.lit(OTHER_BRAND_TERM) * F.coalesce("n_brand", F.lit(0))
                                + F.lit(PRODUCT_TERM + NOVELTY_BONUS)).alias("base")))
    base = materialize(base)
    cells = materialize(relevant_cells(layout, cat, brand, base))
    untouched_best = best_free_products(layout, cells, base, touched, k)
    # Touched catalog products: their cell's score without the bonus.
    touched_scored = (touched.join(layout.products.select("product_id", "cell_id"), "product_id")
                      .join(cells.select("user_id", "cell_id", "raw"), ["user_id", "cell_id"], "left")
                      .join(base, "user_id")
                      .select("user_id", "product_id",
                              (F.coalesce("raw", F.col("base")) - F.lit(NOVELTY_BONUS)).alias("raw")))
    # Largest score: over untouched products of each cell and class, and over touched ones.
    tex = _excluded_in_layout(layout, touched)
    touched_per_cell = tex.groupBy("user_id", "cell_id").agg(F.count(F.lit(1)).alias("_t"))
    free_cells = (cells.join(touched_per_cell, ["user_id", "cell_id"], "left")
                  .where(F.col("size") - F.coalesce("_t", F.lit(0)) > 0))
    rel_stats = cells.groupBy("user_id").agg(F.sum("size").alias("_covered"))
    touched_default = (tex.join(cells.select("user_id", "cell_id"), ["user_id", "cell_id"], "left_anti")
                       .groupBy("user_id").agg(F.count(F.lit(1)).alias("_td")))
    default_free = (base.join(rel_stats, "user_id", "left").join(touched_default, "user_id", "left")
                    .where(F.lit(layout.size) - F.coalesce("_covered", F.lit(0))
                           - F.coalesce("_td", F.lit(0)) > 0)
                    .select("user_id", F.col("base").alias("raw")))
    top = (free_cells.select("user_id", "raw").unionByName(default_free)
           .unionByName(touched_scored.select("user_id", "raw"))
           .groupBy("user_id").agg(F.max("raw").alias("max_raw")))
    scores = (untouched_best.unionByName(touched_scored).join(top, "user_id")
              .select("user_id", "product_id", (F.col("raw") / F.col("max_raw")).alias("score")))
    ranked = rank_within(scores, ["user_id"], [score_key("score").desc(), F.col("product_id")], k)
    return ranked.select("user_id", F.col("rank").cast("int"), "product_id", "score")


def _recency_sql(users_sql: str, aff_sql: str, novelty: bool, touched_sql: str | None = None) -> str:
    """Dense statement of the recency score over users x catalog (a check, not a plan)."""
    bonus = ("CASE WHEN t.product_id IS NULL THEN 0.2 ELSE 0 END" if novelty else "0.2")
    touched_join = (f"LEFT JOIN ({touched_sql}) t ON t.user_id = g.user_id AND t.product_id = g.product_id"
                    if novelty else "")
    return f"""
WITH u AS ({users_sql}), aff AS ({aff_sql}),
cnt AS (SELECT user_id, COUNT(*) FILTER (WHERE dimension = 'category') AS nc,
               COUNT(*) FILTER (WHERE dimension = 'brand') AS nb FROM aff GROUP BY user_id),
g AS (SELECT u.user_id, p.product_id, p.category, p.brand FROM u CROSS JOIN products p),
raw AS (SELECT g.user_id, g.product_id,
               0.30 * ln(1 + COALESCE(ac.weight, 0)) + 0.25 * ln(1 + COALESCE(ab.weight, 0))
               + 0.10 * (COALESCE(c.nc, 0) - CASE WHEN ac.weight IS NULL THEN 0 ELSE 1 END)
               + 0.065 * (COALESCE(c.nb, 0) - CASE WHEN ab.weight IS NULL THEN 0 ELSE 1 END)
               + 0.065 + {bonus} AS raw
        FROM g LEFT JOIN aff ac ON ac.user_id = g.user_id AND ac.dimension = 'category' AND ac.value = g.category
        LEFT JOIN aff ab ON ab.user_id = g.user_id AND ab.dimension = 'brand' AND ab.value = g.brand
        LEFT JOIN cnt c ON c.user_id = g.user_id {touched_join}),
s AS (SELECT user_id, product_id, raw / MAX(raw) OVER (PARTITION BY user_id) AS score FROM raw)
"""


def _window_sql(seconds: int, decay: str) -> str:
    factor = "(1 - exp(-0.05 * age))" if decay == "saturating" else "exp(-0.05 * age)"
    return f"""
WITH d AS (SELECT user_id, product_id,
                  CASE interaction_type WHEN 'view' THEN 1 WHEN 'add_to_cart' THEN 3 WHEN 'purchase' THEN 5 ELSE 0 END
                  * {factor} AS fw
           FROM (SELECT *, (epoch_us(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch_us(ts)) / 1e6 AS age FROM interactions
                 WHERE user_id IS NOT NULL AND product_id IS NOT NULL
                   AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
                   AND ts >= TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL {seconds} SECOND)),
j AS (SELECT d.user_id, d.fw, p.category, p.brand FROM d JOIN products p USING (product_id))
SELECT user_id, 'category' AS dimension, category AS value, SUM(fw) AS weight FROM j WHERE category IS NOT NULL GROUP BY 1, 3
UNION ALL SELECT user_id, 'brand', brand, SUM(fw) FROM j WHERE brand IS NOT NULL GROUP BY 1, 3
"""


WARM_USERS_SQL = """
SELECT user_id FROM users WHERE user_id IN (
  SELECT user_id FROM interactions WHERE user_id IS NOT NULL AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
  GROUP BY user_id HAVING MAX(ts) >= TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 30 DAY)
"""

RECENCY_SCORES_SQL = _recency_sql(WARM_USERS_SQL, _window_sql(30 * 86400, "saturating"), False) + """
SELECT user_id, rank, product_id, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, product_id) AS INTEGER) AS rank
  FROM s) WHERE rank <= 20
"""

_NOVELTY_EVENTS = """
SELECT DISTINCT user_id, product_id FROM interactions WHERE user_id IS NOT NULL AND product_id IS NOT NULL
  AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00' AND ts >= TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 180 SECOND
"""

RECENCY_SCORES_NOVELTY_SQL = _recency_sql(
    f"SELECT DISTINCT user_id FROM ({_NOVELTY_EVENTS})", _window_sql(180, "exponential"), True,
    _NOVELTY_EVENTS) + """
SELECT user_id, rank, product_id, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, product_id) AS INTEGER) AS rank
  FROM s) WHERE rank <= 20
"""
