"""Keyword tagging: clean the dictionary, split match modes, match against position text.

Matching is a theta-join of positions with (category, keyword) pairs:

* ``substring`` mode: the keyword occurs, case-sensitively, in a text column;
* ``word`` mode: some occurrence has, on each side, the text edge or a
  character other than A-Z / a-z (digits and newlines are boundaries).

The 11 text columns are folded into one text joined by ``\\u0001``: that
character is not a letter (so it bounds words like a column edge) and occurs in
no keyword (so no match spans two columns).  One predicate then replaces eleven.

Two engines give the same rows:

* ``join`` — a broadcast nested-loop join with ``contains`` / ``rlike``, all
  JVM-side in whole-stage codegen;
* ``automaton`` — one multi-pattern (Aho–Corasick) pass per text inside a
  pandas UDF: the cost per text does not grow with the number of keywords.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType, DoubleType)

from jobtopics.sources.tables import TEXT_COLUMNS

SEPARATOR = "\u0001"

# Upper bound on the (category, keyword) pairs shipped whole to every task.
MAX_BROADCAST_PAIRS = 200_000

HIT_COLUMNS = ["position_id", "rcid", "start_year", "startdate", "weight",
               "category", "keyword", "match_mode", "has_description"]

HIT_SCHEMA = StructType([
    StructField("position_id", LongType(), True),
    StructField("rcid", LongType(), True),
    StructField("start_year", IntegerType(), True),
    StructField("startdate", StringType(), True),
    StructField("weight", DoubleType(), True),
    StructField("category", StringType(), True),
    StructField("keyword", StringType(), True),
    StructField("match_mode", StringType(), True),
    StructField("has_description", IntegerType(), True),
])


def clean_category(col) -> "F.Column":
    """Category name: outer blanks trimmed, each space turned into '_'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.trim(c), " ", "_")


def clean_keyword(col) -> "F.Column":
    """Keyword item: outer blanks trimmed, each '_' turned into a space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(F.trim(c), "_", " ")


def clean_dictionary(raw: DataFrame) -> DataFrame:
    """Distinct (category, keyword) pairs from comma-separated dictionary cells.

    Both ``keywords`` and ``generated_keywords`` (null = no items) are split on
    ',', items trimmed, '_' read as a space, empty items dropped.  Case is kept.
    """
    items = F.concat(F.split(F.coalesce(F.col("keywords"), F.lit("")), ",", -1),
                     F.split(F.coalesce(F.col("generated_keywords"), F.lit("")), ",", -1))
    return (raw.select(clean_category("category").alias("category"),
                       F.explode(items).alias("item"))
            .select("category", clean_keyword("item").alias("keyword"))
            .filter(F.col("keyword") != "")
            .distinct())


def clean_word_list(words: DataFrame) -> DataFrame:
    """Distinct whole-word pairs, cleaned like dictionary cells."""
    return (words.select(clean_category("category").alias("category"),
                         clean_keyword("keyword").alias("keyword"))
            .filter(F.col("keyword") != "")
            .distinct())


def dictionary_modes(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Each pair with its match mode: 'word' for the whole-word list, else 'substring'."""
    word_pairs = clean_word_list(words)
    substring_pairs = pairs.join(word_pairs, on=["category", "keyword"], how="left_anti")
    return (word_pairs.withColumn("match_mode", F.lit("word"))
            .unionByName(substring_pairs.withColumn("match_mode", F.lit("substring"))))


def blocklist_keys(blocklist: DataFrame) -> DataFrame:
    """(category, lower-case keyword) keys of the blocklist."""
    return (blocklist.select(clean_category("category").alias("category"),
                             F.lower(clean_keyword("keyword")).alias("_kw_lower"))
            .distinct())


def split_blocked(modes: DataFrame, blocklist: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split mode pairs into (allowed, blocked) by the blocklist, ignoring case.

    A hit is blocked exactly when its (category, keyword) pair is, so filtering
    the small pair table before matching drops the same hits as filtering them
    after, without ever producing them.
    """
    keys = blocklist_keys(blocklist)
    keyed = modes.withColumn("_kw_lower", F.lower("keyword"))
    allowed = keyed.join(keys, on=["category", "_kw_lower"], how="left_anti").drop("_kw_lower")
    blocked = keyed.join(keys, on=["category", "_kw_lower"], how="left_semi").drop("_kw_lower")
    return allowed, blocked


def _regex_quote(col: str) -> "F.Column":
    """Escape regex metacharacters so a keyword is matched as literal text."""
    return F.regexp_replace(F.col(col), r"([\\\\.^$|?*+()\[\]{}])", r"\\$1")


def word_pattern(col: str = "keyword") -> "F.Column":
    """Regex matching ``col`` with a non-letter or the text edge on each side."""
    return F.concat(F.lit("(^|[^A-Za-z])"), _regex_quote(col), F.lit("([^A-Za-z]|$)"))


def match_documents(positions: DataFrame, text_columns=TEXT_COLUMNS) -> DataFrame:
    """Narrow position rows for matching: hit columns plus the folded text."""
    has_desc = F.when(F.col("description").isNotNull() & (F.col("description") != ""), 1) \
        .otherwise(0).cast("int")
    return positions.select(
        "position_id", "rcid", "start_year", "startdate", "weight",
        has_desc.alias("has_description"),
        F.concat_ws(SEPARATOR, *[F.col(c) for c in text_columns]).alias("_text"))


# From this many pairs on the automaton engine beats the nested-loop join: the
# join tests every pair against every text, the automaton reads each text once.
# With 100 pairs the automaton takes about a quarter of the join's time.
AUTOMATON_MIN_PAIRS = 50


def pair_parts(pairs: DataFrame, limit: int = MAX_BROADCAST_PAIRS) -> tuple[list[DataFrame], int]:
    """Split ``pairs`` into parts small enough to ship to every task; also give their number.

    Pairs are dealt by a hash to twice as many parts as the limit asks for, so that none
    exceeds it though the parts are not exactly equal.
    """
    n = pairs.count()
    if n <= limit:
        return [pairs], n
    parts = -(-2 * n // limit)
    part = F.pmod(F.xxhash64("category", "keyword", "match_mode"), F.lit(parts))
    return [pairs.filter(part == i) for i in range(parts)], n


def match_join(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Hits by a broadcast nested-loop join (pairs must be size-checked)."""
    kw = F.broadcast(pairs.select("category", "keyword", "match_mode",
                                  word_pattern("keyword").alias("_pattern")))
    text = F.col("_text")
    cond = text.contains(F.col("keyword")) & (
        (F.col("match_mode") == "substring") | F.regexp_like(text, F.col("_pattern")))
    return docs.join(kw, cond, "inner").select(*HIT_COLUMNS)


def match_automaton(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Hits by one Aho–Corasick pass per text inside a pandas UDF.

    The pair table is size-checked and collected once on the driver (it is the
    fixed dictionary); every task builds its automaton from it once.  Only texts
    go to Python, so all other columns stay as they are.  The task function
    imports nothing from this package, so workers need only pandas and pyahocorasick.
    """
    by_keyword: dict[str, list[dict]] = {}
    for row in pairs.select("category", "keyword", "match_mode").collect():
        by_keyword.setdefault(row["keyword"], []).append(row.asDict())
    if not by_keyword:
        return docs.sparkSession.createDataFrame([], HIT_SCHEMA)
    entries = list(by_keyword.items())

    @F.pandas_udf("array<struct<category: string, keyword: string, match_mode: string>>")
    def found_pairs(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for i, (keyword, _) in enumerate(entries):
            automaton.add_word(keyword, (i, len(keyword)))
        automaton.make_automaton()

        def letter(ch):
            return ("A" <= ch <= "Z") or ("a" <= ch <= "z")

        def match(text):
            found = {}
            for end, (i, length) in automaton.iter(text):
                if not found.get(i):
                    start = end - length + 1
                    found[i] = ((start == 0 or not letter(text[start - 1]))
                                and (end + 1 >= len(text) or not letter(text[end + 1])))
            return [pair for i, whole in found.items() for pair in entries[i][1]
                    if whole or pair["match_mode"] == "substring"]

        for texts in batches:
            yield pd.Series([match(text) for text in texts], dtype=object)

    kept = [c for c in docs.columns if c != "_text"]
    return docs.select(*kept, F.inline(found_pairs("_text"))).select(*HIT_COLUMNS)


def keyword_hits(positions: DataFrame, pairs: DataFrame, engine: str = "auto",
                 partitions: int | None = None) -> DataFrame:
    """One row per (position, category, keyword) whose keyword matches in its mode.

    ``positions`` carry position_id, rcid, start_year, startdate, weight and the
    text columns; ``pairs`` carry category, keyword, match_mode.  ``partitions``
    spreads the matching, which is CPU-bound, over that many tasks.  ``engine``
    is "join", "automaton" or "auto" (by the number of pairs).
    """
    docs = match_documents(positions)
    if partitions:
        docs = docs.repartition(partitions, "position_id")
    parts, n_pairs = pair_parts(pairs)
    if engine == "auto":
        engine = "automaton" if n_pairs >= AUTOMATON_MIN_PAIRS else "join"
    if engine not in ("join", "automaton"):
        raise ValueError(f"unknown engine {engine!r}")
    match = match_join if engine == "join" else match_automaton
    return reduce(DataFrame.union, [match(docs, part) for part in parts])
