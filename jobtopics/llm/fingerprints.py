"""I-Match fingerprints: hashes of a document's telling terms over several lexicons.

A term tells much if it is neither in very many nor in very few documents, that is if
its inverse document frequency lies in a band.  The distinct terms in the band are
sorted, and those that belong to each of several random subsets of the lexicon are hashed
together.  Small edits change few terms, so most small subsets keep their hash.

The subsets come in sizes: eight of one eighth of the lexicon each, eight of half that
size, and so on.  Whatever a text's length, some of them hold about one of its terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from jobtopics.llm.tables import read_documents, shuffle_partitions, stored

#: Terms in more than this share of the documents, or in less, are left out.
MAX_SHARE = 0.05
MIN_SHARE = 5e-6
#: With fewer telling terms than this, all terms of a text are used.  Without this rule,
#: texts of a small vocabulary, whose words are all frequent, could not be told apart.
MIN_TERMS = 4
#: Frequencies are counted by hash in this many buckets (a power of two), so that the
#: lexicon has a fixed size: one bit for each.
BUCKETS = 1 << 20
SIZES = 12
SUBSETS = 8
#: Subsets that two fingerprints are compared on, the smallest ones that hold a term.
#: Larger ones hold several terms and hardly outlast an edit, so they would hide likeness.
COMPARED = 16


def _hashes(text: Column) -> Column:
    """Hashes of the distinct terms: runs of letters, digits and marks, lower-cased."""
    terms = F.transform(F.split(F.lower(text), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), lambda t: F.xxhash64(t))
    return F.array_remove(F.array_distinct(terms), F.xxhash64(F.lit("")))


def telling_terms(docs: DataFrame) -> DataFrame:
    """One row with the lexicon as ``bits``: a bit for each bucket, set if its terms tell much."""
    total = docs.count()
    counts = (docs.select(F.explode(_hashes(F.col("text"))).alias("hash"))
              .groupBy(F.col("hash").bitwiseAND(F.lit(BUCKETS - 1)).alias("bucket")).agg(F.count("*").alias("n"))
              .where(F.col("n").between(MIN_SHARE * total, max(2.0, MAX_SHARE * total))))
    words = counts.select(F.shiftright("bucket", 6).alias("at"),
                          F.expr("shiftleft(1L, cast(bucket & 63 as int))").alias("bits"))
    every = docs.sparkSession.range(BUCKETS // 64).select(F.col("id").alias("at"), F.lit(0).cast("long").alias("bits"))
    words = words.union(every).groupBy("at").agg(F.bit_or("bits").alias("bits"))
    return stored(words.agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "bits"))),
                                        lambda x: x["bits"]).alias("bits")), "lexicon")


def _subset_hashes(terms: Column) -> Column:
    """A 16-bit hash for each lexicon subset, smallest subsets last; 0 if it holds no term.

    Bits of a term's hash say which subsets it belongs to.  ``terms`` is sorted, so equal
    sets give equal hashes.
    """
    def subset(left: Column, group: Column) -> Column:
        held = F.filter(left, lambda t: F.shiftrightunsigned(t, 56).bitwiseAND(F.lit(SUBSETS - 1)) == group)
        return F.when(F.size(held) == 0, F.lit(0)).otherwise((F.pmod(F.xxhash64(held), F.lit(65535)) + 1).cast("int"))

    def smaller(state: Column, size: Column) -> Column:
        return F.struct(F.filter(state["left"], lambda t: F.getbit(t, size + 24) == 0).alias("left"),
                        F.concat(state["hashes"], F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)),
                                                              lambda g: subset(state["left"], g))).alias("hashes"))

    start = F.struct(terms.alias("left"), F.array().cast("array<int>").alias("hashes"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(SIZES - 1)), start, smaller, lambda state: state["hashes"])


def with_fingerprint(docs: DataFrame, lexicon: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of a text column: an array of ``SIZES * SUBSETS`` hashes.

    Equal texts have equal fingerprints.  A null or empty text, or one without terms, has
    only zeros.
    """
    known = lambda t: F.getbit(F.get(F.col("_bits"), F.shiftright(t.bitwiseAND(F.lit(BUCKETS - 1)), 6).cast("int")),
                               t.bitwiseAND(F.lit(63)).cast("int")) == 1
    return (docs.withColumn("_terms", _hashes(F.coalesce(text, F.lit("")))).withColumn("_bits", lexicon.scalar())
            .withColumn("_telling", F.filter("_terms", known))
            .withColumn("_used", F.sort_array(F.when(F.size("_telling") < MIN_TERMS, F.col("_terms"))
                                              .otherwise(F.col("_telling"))))
            .withColumn(name, _subset_hashes(F.col("_used"))).drop("_terms", "_bits", "_telling", "_used"))


def likeness(a: Column | str, b: Column | str) -> Column:
    """From 0 to 1: how many of the smallest subsets with a term in either text have equal hashes.

    Such a subset mostly holds a single term, so this estimates the share of common terms,
    with a standard error of 1/8 at most where ``COMPARED`` subsets hold one.
    Two texts without terms are equal.
    """
    pairs = F.filter(F.zip_with(a, b, lambda x, y: F.struct(x.alias("x"), y.alias("y"))),
                     lambda p: (p["x"] != 0) | (p["y"] != 0))
    used = F.slice(F.reverse(pairs), 1, COMPARED)
    return F.coalesce(F.try_divide(F.size(F.filter(used, lambda p: p["x"] == p["y"])), F.size(used)), F.lit(1.0))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the document with the next smaller id; the last one gets the first.

    Documents are dealt to ranges of ids.  The first document of each range is also sent to
    the range before it, so every document finds its successor within one range.
    """
    depth = max(1, (4 * shuffle_partitions(docs.sparkSession)).bit_length() - 1)
    cuts = docs.approxQuantile("doc_id", [i / 2**depth for i in range(1, 2**depth)], 0.1 / 2**depth)
    if not cuts:
        cuts = [0.0] * (2**depth - 1)
    steps = F.lit([2**k for k in reversed(range(depth))])
    place = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(F.lit(cuts), at + step - 1) <= F.col("doc_id"), at + step).otherwise(at))
    docs = docs.withColumn("_range", place)
    tops = docs.groupBy("_range").agg(F.max("doc_id").alias("_top"))
    order = W.orderBy("_range")
    above = F.coalesce(F.lead("_range").over(order), F.min("_range").over(W.partitionBy()))
    tops = tops.select(F.col("_top"), above.alias("_above"))
    own = F.struct(F.col("_range").alias("range"), F.lit(False).alias("copy"))
    sent = F.when(F.col("_above").isNotNull(), F.struct(F.col("_above").alias("range"), F.lit(True).alias("copy")))
    dealt = (docs.join(F.broadcast(tops), F.col("doc_id") == F.col("_top"), "left")
             .withColumn("_at", F.explode(F.array_compact(F.array(own, sent)))))
    follow = W.partitionBy("_at.range").orderBy("_at.copy", F.desc_nulls_last("doc_id"), columns[0])
    return (dealt.withColumns({f"next_{c}": F.lead(c).over(follow) for c in columns})
            .where("not _at.copy").drop("_range", "_top", "_above", "_at"))


def edited_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well fingerprints tell an edited document from another one.

    The edited text has its last third replaced by the beginning of the next document.
    """
    docs = read_documents(spark, base_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lexicon = telling_terms(docs)
    pairs = with_next(with_fingerprint(docs, lexicon), ["text", "fingerprint"])
    third = F.floor(F.char_length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - third),
                      F.substring("next_text", F.lit(1), third))
    pairs = with_fingerprint(pairs.withColumn("edited", edited), lexicon, "edited", "edited_fingerprint")
    shown = lambda name: F.array_join(F.transform(name, lambda h: F.lpad(F.hex(h), 4, "0")), "").alias(name)
    return pairs.select("doc_id", F.char_length("text").cast("long").alias("n_chars"),
                        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                        shown("fingerprint"), shown("edited_fingerprint"),
                        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
                        likeness("fingerprint", "next_fingerprint").alias("near_next"))
