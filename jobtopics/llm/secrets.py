"""Secret scans that link the parts of a credential.

Some strings are secrets by their look alone: values assigned to a password or token,
access key ids, long hexadecimal strings.  Others are weak candidates: a bare random
string, a user name, the address of a service.  A weak candidate is reported only if
parts that complete it stand close by, found with an interval join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtopics.llm.tables import read_documents, restored, set_aside, stored

#: Kinds that are always reported, in the order used for sorting: the pattern, and the
#: least length of its last group, or of the whole match if it has none.
CERTAIN = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}
#: Kinds that need company.
WEAK = {
    "user": (r"""\b(?i:user(?:_?name)?|login|client_?id|account_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9._@-]+)""", 3),
    "key": (r"(?<![A-Za-z0-9+/_=-])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])"
            r"([A-Za-z0-9+/_-]{32,}={0,2})", 32),
    "endpoint": (r"""(\b(?i:https?|ftps?|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\x00-\x20"'<>]+)""", 8),
}
KINDS = [*CERTAIN, *WEAK]

#: What a kind is to a credential, and which other parts complete it.
ROLES = {"assign": "secret", "hex": "secret", "key": "secret", "access": "identifier", "user": "identifier",
         "endpoint": "endpoint"}
COMPLETED_BY = {"user": ["secret"], "key": ["identifier"], "endpoint": ["identifier", "secret"]}
#: Most characters between parts of one credential.
SCOPE = 200

_SPANS = "array<struct<start:int,rank:int,end:int>>"


def _spans(text: Column, kind: str) -> Column:
    """Leftmost matches of a kind that do not overlap, as spans in code points.

    Each match is taken together with the text since the last one, so that lengths
    add up to positions.  Matches with too short a value are dropped afterwards.
    """
    pattern, least = (CERTAIN | WEAK)[kind]
    step = F.lit(rf"\G(?s:(.*?))({pattern})")
    lengths = [F.transform(F.regexp_extract_all(text, step, F.lit(group)), F.char_length) for group in (1, 2, 3)]
    found = F.arrays_zip(*[x.alias(name) for x, name in zip(lengths, ("gap", "match", "value"))])
    rank = F.lit(KINDS.index(kind))

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        span = F.struct(start.alias("start"), rank.alias("rank"), (start + x["match"]).alias("end"))
        kept = F.when(x["value"] >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct((start + x["match"]).alias("at"), kept.alias("spans"))

    none = F.array().cast(_SPANS)
    spans = F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(none)


def _reach(start: Column, end: Column) -> Column:
    """The cells of ``SCOPE`` characters that a span and its surroundings touch."""
    return F.sequence(F.floor((start - SCOPE) / SCOPE), F.floor((end + SCOPE) / SCOPE))


def _completed(parts: DataFrame) -> DataFrame:
    """The weak parts that have all complementary roles within ``SCOPE`` characters.

    Parts meet in cells of the text, so a long document is joined piece by piece, and a
    semi-join never lists the pairs.
    """
    rank = lambda names: F.col("rank").isin([KINDS.index(name) for name in names])
    done = []
    for kind, roles in COMPLETED_BY.items():
        weak = parts.where(rank([kind])).withColumn("cell", F.explode(F.sequence(
            F.floor(F.col("start") / SCOPE), F.floor(F.col("end") / SCOPE))))
        for role in roles:
            other = (parts.where(rank([name for name in KINDS if ROLES[name] == role]))
                     .select("doc_id", "text_hash", F.col("start").alias("from"), F.col("end").alias("to"),
                             F.explode(_reach(F.col("start"), F.col("end"))).alias("cell")))
            near = ((weak["doc_id"].eqNullSafe(other["doc_id"])) & (weak["text_hash"] == other["text_hash"])
                    & (weak["cell"] == other["cell"])
                    & (other["from"] <= weak["end"] + SCOPE) & (weak["start"] <= other["to"] + SCOPE))
            weak = weak.join(other, near, "left_semi")
        done.append(weak.select("doc_id", "text_hash", "start", "rank", "end"))
    return done[0].union(done[1]).union(done[2]).distinct()


def secret_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``certain`` and ``spans``, one row per row of ``docs``.

    ``certain`` holds the spans of the kinds in ``CERTAIN`` and ``spans`` also the weak ones
    that are complete; both are arrays of (start, rank of the kind, end), sorted.  Positions
    are code points, ends are exclusive.  A null text counts as empty.  Repeated rows get
    equal results.
    """
    text = F.coalesce("text", F.lit(""))
    certain = F.array_sort(F.concat(*[_spans(text, kind) for kind in CERTAIN]))
    found = stored(docs.select("doc_id", F.xxhash64(text).alias("text_hash"), certain.alias("certain"),
                               F.concat(*[_spans(text, kind) for kind in WEAK]).alias("weak")), "secret_parts")
    # A weak part inside a certain one is the same secret.
    apart = F.filter("weak", lambda w: ~F.exists("certain", lambda c: (c["start"] < w["end"]) & (w["start"] < c["end"])))
    parts = (found.where(F.size("weak") > 0)
             .select("doc_id", "text_hash", F.inline(F.concat("certain", apart))).distinct())
    added = (_completed(parts).groupBy("doc_id", "text_hash")
             .agg(F.collect_list(F.struct("start", "rank", "end")).alias("added"))
             .withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"}))
    return (found.join(added, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
            .select("doc_id", "text_hash", "certain",
                    F.array_sort(F.concat("certain", F.coalesce("added", F.array().cast(_SPANS)))).alias("spans")))


def without_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret replaced by ``mark``; the other text and columns stay.

    ``n_chars``, if there is such a column, follows the new text.
    """
    spans = (secret_spans(docs).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"])
             .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans")))
    spans = stored(spans, "secret_spans")
    read = ["doc_id", "text", "n_chars"]
    joined = set_aside(docs, read).join(spans, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left")

    def cut(state: Column, span: Column) -> Column:
        """Add the text between the last secret and this one, and a mark unless they overlap."""
        clear = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        new = F.when(span["start"] >= state["at"], F.concat(state["text"], clear, F.lit(mark))).otherwise(state["text"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), new.alias("text"))

    clean = F.aggregate("_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), cut,
                        lambda state: F.concat(state["text"], F.substring(F.col("text"), state["at"] + 1, F.lit(2**31 - 1))))
    found = F.col("_spans").isNotNull()
    joined = joined.withColumn("_clean", F.when(found, clean).otherwise(F.col("text")))
    columns = {"text": F.col("_clean")}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        columns["n_chars"] = F.when(found, F.char_length("_clean")).otherwise(F.col("n_chars")).cast(kind)
    return joined.withColumns(columns).select(restored(docs.columns, read))


def _listed(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(F.lit(KINDS), s["rank"]), s["start"], s["end"])), ",")


def secrets_found(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of the secrets of every document."""
    count = lambda kind: F.size(F.filter("certain", lambda s: s["rank"] == KINDS.index(kind))).cast("long")
    return secret_spans(read_documents(spark, base_dir)).select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in CERTAIN],
        F.sha2(_listed("certain").cast("binary"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
