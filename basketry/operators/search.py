"""Catalog search: exact filters, facets, keyword matching and BM25 ranking.

Tokenisation everywhere: lower-case, split at every character that is not a
Unicode letter or decimal digit, drop empty pieces.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.expressions import tokens
from basketry.operators.ranking import dense_positions

TEXT_FIELDS = ("product_name", "description", "category", "brand")
LISTING = ("product_id", "product_name", "category", "brand", "price")
# BM25 parameters (Robertson and Zaragoza, 2009).
BM25_K1 = 1.2
BM25_B = 0.75


def filter_products(products: DataFrame, category: str | None = "garden",
                    brand: str | None = "NORVIK") -> DataFrame:
    """Whole-value, case-insensitive, literal filters; a None filter is off."""
    cond = F.lit(True)
    if category is not None:
        cond = cond & (F.lower(F.col("category")) == F.lower(F.lit(category)))
    if brand is not None:
        cond = cond & (F.lower(F.col("brand")) == F.lower(F.lit(brand)))
    return products.where(cond).select(*LISTING)


FILTER_PRODUCTS_SQL = """
SELECT product_id, product_name, category, brand, price FROM products
WHERE lower(category) = lower('garden') AND lower(brand) = lower('NORVIK')
"""


def catalog_facets(products: DataFrame) -> DataFrame:
    """Distinct non-empty categories and brands, exactly as stored."""
    long = products.select(F.explode(F.array(
        F.struct(F.lit("category").alias("dimension"), F.col("category").alias("value")),
        F.struct(F.lit("brand").alias("dimension"), F.col("brand").alias("value")))).alias("f"))
    return (long.select("f.dimension", "f.value")
            .where(F.col("value").isNotNull() & (F.col("value") != "")).distinct())


CATALOG_FACETS_SQL = """
SELECT DISTINCT 'category' AS dimension, category AS value FROM products WHERE category IS NOT NULL AND category <> ''
UNION
SELECT DISTINCT 'brand', brand FROM products WHERE brand IS NOT NULL AND brand <> ''
"""


def product_tokens(products: DataFrame) -> Column:
    """All tokens of a product's text fields (null fields add none)."""
    return F.concat(*[tokens(F.col(c)) for c in TEXT_FIELDS])


def keyword_match_products(products: DataFrame, query: str = "red widget") -> DataFrame:
    """Products sharing at least one query term; matched_terms counts distinct terms."""
    terms = F.array_distinct(tokens(F.lit(query)))
    matched = F.size(F.array_intersect(terms, F.array_distinct(product_tokens(products))))
    return (products.select("product_id", matched.cast("int").alias("matched_terms"))
            .where(F.col("matched_terms") > 0))


KEYWORD_MATCH_PRODUCTS_SQL = r"""
WITH q AS (SELECT DISTINCT t FROM (SELECT unnest(regexp_split_to_array(lower('red widget'), '[^\pL\p{Nd}]+')) AS t) WHERE t <> ''),
d AS (SELECT product_id,
             unnest(regexp_split_to_array(lower(concat_ws(' ', product_name, description, category, brand)), '[^\pL\p{Nd}]+')) AS t
      FROM products)
SELECT product_id, CAST(COUNT(DISTINCT d.t) AS INTEGER) AS matched_terms FROM d JOIN q ON q.t = d.t GROUP BY product_id
"""


def word_forms(toks: Column) -> Column:
    """Singular and plural alike: a token of four or more characters ending in s, but not
    ss, loses that s."""
    return F.transform(toks, lambda t: F.regexp_replace(t, "^(...*[^s])s$", "$1"))


def parse_query(query: str) -> tuple[list[str], list[str], list[str]]:
    """Split a search string into optional terms, what a minus excludes (a word or a
    quoted phrase), and required ``"quoted phrases"``."""
    optional, excluded, phrases = [], [], []
    for minus, phrase, word in re.findall(r'(-?)(?:"([^"]*)"|([^\s"]+))', query):
        if minus:
            excluded.append(phrase or word)
        elif word:
            optional.append(word)
        else:
            phrases.append(phrase)
    return optional, excluded, phrases


def bm25(docs: DataFrame, terms: Column) -> DataFrame:
    """BM25 score of each of ``docs`` (product_id, toks) that has one of the query's terms."""
    stats = docs.agg(F.count(F.lit(1)).alias("n_docs"), F.avg(F.size("toks")).alias("avg_len"))
    n_docs, avg_len = stats.first()
    postings = (docs.select("product_id", F.size("toks").alias("len"),
                            F.explode(F.array_intersect(F.array_distinct("toks"), terms)).alias("term"), "toks")
                .select("product_id", "len", "term",
                        F.size(F.filter("toks", lambda t: t == F.col("term"))).alias("tf")))
    scored = postings.join(postings.groupBy("term").agg(F.count(F.lit(1)).alias("df")), "term")
    idf = F.log(F.lit(1.0) + (F.lit(n_docs) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    norm = F.col("tf") + BM25_K1 * (F.lit(1 - BM25_B) + BM25_B * F.col("len") / F.lit(avg_len))
    return scored.groupBy("product_id").agg(F.sum(idf * F.col("tf") * (BM25_K1 + 1) / norm).alias("score"))


def search_products(products: DataFrame, query: str = "red widget", category: str | None = None,
                    brand: str | None = None) -> DataFrame:
    """Keyword search ranked by BM25 over name, description, category and brand,
    ANDed with the exact filters; ordered by score descending, no limit.

    Any optional term matches; ``-term`` and ``-"a phrase"`` exclude; a quoted phrase is
    required. Singular and plural match each other. Without a term to look for, all
    products that pass the filters and exclusions come back, with a null score.
    """
    listing = filter_products(products, category, brand).select("product_id")
    optional, excluded, phrases = parse_query(query)
    docs = products.select("product_id", word_forms(product_tokens(products)).alias("toks"))
    spaced = F.concat(F.lit(" "), F.array_join("toks", " "), F.lit(" "))

    def has(phrase: str) -> Column:
        return spaced.contains(F.concat(F.lit(" "), F.array_join(word_forms(tokens(F.lit(phrase))), " "), F.lit(" ")))

    keep = docs.join(listing, "product_id", "left_semi")
    for phrase in excluded:
        keep = keep.where(~has(phrase))
    for phrase in phrases:
        keep = keep.where(has(phrase))
    found = products.select(*LISTING).join(keep.select("product_id"), "product_id", "left_semi")
    if not optional and not phrases:
        return found.select("*", F.lit(None).cast("double").alias("score"))
    terms = F.array_distinct(word_forms(F.concat(*[tokens(F.lit(t)) for t in optional + phrases])))
    return found.join(bm25(docs, terms), "product_id").orderBy(F.col("score").desc(), F.col("product_id"))


def search_products_ranked(products: DataFrame, query: str = "red widgets", category: str | None = None,
                           brand: str | None = None) -> DataFrame:
    """Products that share a word with the query, with their place from 1 by BM25.

    Scores are rounded to nine decimals for the order; ties go to the lower product id.
    Filters don't change the statistics behind the scores.
    """
    docs = products.select("product_id", word_forms(product_tokens(products)).alias("toks"))
    listing = filter_products(products, category, brand).select("product_id")
    scored = bm25(docs, F.array_distinct(word_forms(tokens(F.lit(query))))).join(listing, "product_id", "left_semi")
    placed = dense_positions(scored.withColumn("_order", -F.round("score", 9)), ["_order", "product_id"], out="_place")
    return placed.select("product_id", (F.col("_place") + 1).cast("int").alias("rank"), "score")
