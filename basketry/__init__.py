"""basketry: shopper analytics and product recommendations as Spark DataFrame jobs.

Every operator takes DataFrames and returns a DataFrame. Recommendations are
computed for all shoppers in one distributed plan: collaborative filtering,
recent category and brand affinity, location and context popularity, matrix
factorisation and a hybrid that routes cold, stale and warm shoppers.
"""

from basketry.config import DEFAULT_AS_OF

__all__ = ["DEFAULT_AS_OF"]
