"""Explicit schemas and readers for the input tables.

Every read names its schema, so a changed file fails loudly instead of being
re-inferred.  Parquet column pruning and filter pushdown apply to every reader:
select the columns a job needs and Catalyst reads only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

ROLE_COLUMNS = ["role_k50", "role_k150", "role_k500", "role_k1000",
                "role_k1500", "role_k5000", "role_k10000", "role_k15000"]

# The working triple sent to the role-title classifier.
ROLE_TRIPLE = ["role_k1500", "role_k5000", "role_k10000"]

# The 11 text columns searched by keyword tagging.
TEXT_COLUMNS = ["title_raw"] + ROLE_COLUMNS + ["onet_title", "description"]


def _struct(fields):
    return StructType([StructField(n, t, True) for n, t in fields])


POSITIONS_SCHEMA = _struct(
    [("position_id", LongType()), ("user_id", LongType()), ("weight", DoubleType()),
     ("salary", DoubleType()), ("startdate", StringType()), ("enddate", StringType()),
     ("rcid", LongType()), ("title_raw", StringType())]
    + [(c, StringType()) for c in ROLE_COLUMNS]
    + [("onet_title", StringType()), ("description", StringType()),
       ("loaded_at", TimestampType())])

FIRM_LINKS_SCHEMA = _struct(
    [("rcid", LongType())]
    + [(c, StringType()) for c in ["company", "primary_name", "ticker", "exchange_name",
                                   "sedol", "isin", "cusip", "cik", "gvkey", "hq_country"]])

ROLE_REPLIES_SCHEMA = _struct(
    [("row_position", LongType()), ("role_k1500", StringType()), ("role_k5000", StringType()),
     ("role_k10000", StringType()), ("reply", StringType()), ("replied_at", TimestampType()),
     ("shard", IntegerType())])

DESCRIPTION_REPLIES_SCHEMA = _struct(
    [("row_position", LongType()), ("position_id", StringType()), ("reply", StringType()),
     ("replied_at", TimestampType())])

KEYWORD_DICTIONARY_SCHEMA = _struct(
    [("category", StringType()), ("keywords", StringType()),
     ("generated_keywords", StringType())])

WORD_KEYWORDS_SCHEMA = _struct([("category", StringType()), ("keyword", StringType())])

KEYWORD_BLOCKLIST_SCHEMA = _struct([("category", StringType()), ("keyword", StringType())])

TOPIC_CATEGORIES_SCHEMA = _struct([("category", StringType()), ("pillar", StringType())])

SCHEMAS = {
    "job_positions": POSITIONS_SCHEMA,
    "firm_links": FIRM_LINKS_SCHEMA,
    "role_replies": ROLE_REPLIES_SCHEMA,
    "description_replies": DESCRIPTION_REPLIES_SCHEMA,
    "keyword_dictionary": KEYWORD_DICTIONARY_SCHEMA,
    "word_keywords": WORD_KEYWORDS_SCHEMA,
    "keyword_blocklist": KEYWORD_BLOCKLIST_SCHEMA,
    "topic_categories": TOPIC_CATEGORIES_SCHEMA,
}

POSITION_COLUMNS = [f.name for f in POSITIONS_SCHEMA.fields]
FIRM_LINK_COLUMNS = [f.name for f in FIRM_LINKS_SCHEMA.fields]


def require_columns(df: DataFrame, columns, what: str = "table") -> DataFrame:
    """Raise when any of ``columns`` is missing from ``df``; return ``df`` otherwise."""
    have = set(df.columns)
    missing = [c for c in columns if c not in have]
    if missing:
        raise ValueError(f"{what} is missing required columns: {missing}")
    return df


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its fixed schema.

    With ``check`` the file's own schema is compared first (a footer read, no
    data scan) and a missing column raises instead of reading as nulls.
    """
    path = table_path(base_dir, name)
    schema = SCHEMAS[name]
    if check:
        require_columns(spark.read.parquet(path), schema.fieldNames(), name)
    return spark.read.schema(schema).parquet(path)


#: How tables are written as CSV and read again: ``\\N`` stands for null, so that null and ''
#: stay apart, quotes inside a value are doubled, and outer blanks belong to the value.
CSV_OPTIONS = {"header": True, "nullValue": "\\N", "escape": '"', "multiLine": True,
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: Texts that are ``\\N``, or that with more backslashes in front; one is added when they are written.
CSV_NULL_TEXT = r"\A(\\+N)\z"


def read_csv_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files written by ``write_csv``; values may hold line breaks."""
    rows = spark.read.schema(schema).options(**CSV_OPTIONS).option("emptyValue", "").csv(path)
    return rows.select(*[
        F.regexp_replace(f.name, r"\A\\(\\+N)\z", "$1").alias(f.name) if f.dataType.typeName() == "string"
        else F.col(f.name) for f in rows.schema.fields])
