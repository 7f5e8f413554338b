"""Shop tables delivered as CSV files with a header line.

Columns are found by their names, whatever their order, and brought to the types of the
stored table. Text stays as it is: commas, quotes, backslashes, line breaks and outer
spaces. A CSV file can't tell null from empty text, so both load as null.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources.tables import SCHEMAS

# Quotes inside quoted text are doubled. Line breaks in text mean that one task reads a
# whole file, so large tables should come as several files.
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False, "mode": "FAILFAST", "maxCharsPerColumn": -1}


def read_csv_table(spark: SparkSession, path: str, name: str, columns: list[str] | None = None) -> DataFrame | None:
    """The table ``name`` from the CSV file or folder at ``path``; None if there is nothing.

    ``columns`` are those the file has to have, by default all of the table. Others are left
    out. A value that doesn't fit its type ends the load with an error.
    """
    try:
        raw = spark.read.options(**CSV_OPTIONS).csv(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    types = {f.name: f.dataType for f in SCHEMAS[name].fields}
    wanted = columns or list(types)
    missing = [c for c in wanted if c not in raw.columns]
    if missing and raw.columns:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    if not raw.columns:  # an empty file has no header either
        return spark.createDataFrame([], ", ".join(f"{c} {types[c].simpleString()}" for c in wanted))
    return raw.select(*(F.nullif(F.col(c), F.lit("")).cast(types[c]).alias(c) for c in wanted))
