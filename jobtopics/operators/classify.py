"""Batch text classification with a pluggable model, and multi-row reply alignment.

A *model* is any picklable callable taking a list of prompt texts and returning
one reply text per prompt (it may raise; a reply may be None).  Classification
runs inside ``mapInPandas``: each task keeps several requests open, one row in
each, retries a failing row a bounded number of times with exponential backoff,
and gives it a null reply when the attempts are exhausted; other rows are not
affected.  Empty prompts are not sent and give a null reply.

Outputs are appended to a Parquet folder in waves of row positions; each wave
is one committed job.  A rerun reads the folder and sends only the rows that
have no output row yet, so a stopped run resumes without repeating finished
rows, and a lost task is recomputed by Spark before its wave commits.
"""

from __future__ import annotations

import json
import re
import time
import urllib.request
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from jobtopics.functions.categories import CATEGORIES
from jobtopics.functions.replies import confidence_of, is_object, parse_single, valid_categories
from jobtopics.session import path_exists

DEFAULT_ATTEMPTS = 5
DEFAULT_BACKOFF = 5.0
DEFAULT_OPEN = 20


class CategoryNameModel:
    """Offline baseline model: the categories whose name words all occur in the
    prompt as whole words, ignoring case; confidence 'low'.

    Useful to dry-run a classification job end to end without a model server.
    """

    def __init__(self, categories=CATEGORIES):
        self.rules = []
        for name in categories:
            words = [w for w in re.split(r"[_\s,&]+", name.lower()) if len(w) > 2]
            self.rules.append((name, [re.compile(r"\b" + re.escape(w) + r"\b") for w in words]))

    def __call__(self, prompts):
        out = []
        for p in prompts:
            text = (p or "").lower()
            cats = [n for n, pats in self.rules if pats and all(r.search(text) for r in pats)]
            out.append(json.dumps({"sasb_categories": cats, "confidence": "low"}))
        return out


class ChatEndpointModel:
    """Model served behind an OpenAI-compatible chat-completions endpoint.

    Each prompt is one request with the given system prompt; the reply is the
    first choice's message text.  Any HTTP or decoding error raises, so the
    caller's retry loop applies.  Replies are not cut unless ``max_tokens`` is given.
    """

    def __init__(self, url: str, model: str, system_prompt: str = "", timeout: float = 600.0,
                 max_tokens: int | None = None, temperature: float = 0.0):
        self.url, self.model, self.system_prompt = url, model, system_prompt
        self.timeout, self.max_tokens, self.temperature = timeout, max_tokens, temperature

    def _one(self, prompt: str) -> str:
        messages = ([{"role": "system", "content": self.system_prompt}] if self.system_prompt else [])
        messages.append({"role": "user", "content": prompt})
        request = {"model": self.model, "messages": messages, "temperature": self.temperature}
        if self.max_tokens is not None:
            request["max_tokens"] = self.max_tokens
        body = json.dumps(request)
        req = urllib.request.Request(self.url, data=body.encode("utf-8"),
                                     headers={"Content-Type": "application/json"})
        with urllib.request.urlopen(req, timeout=self.timeout) as resp:
            data = json.loads(resp.read().decode("utf-8"))
        return data["choices"][0]["message"]["content"]

    def __call__(self, prompts):
        return [self._one(p) for p in prompts]


def call_with_retries(model, prompts, attempts: int, backoff: float, sleep=time.sleep):
    """Replies of ``model`` for ``prompts``; after ``attempts`` failures, all None."""
    for attempt in range(attempts):
        try:
            replies = list(model(prompts))
            if len(replies) != len(prompts):
                raise ValueError("model returned a different number of replies")
            return replies
        except Exception:  # any model failure counts as one attempt
            if attempt + 1 < attempts and backoff > 0:
                sleep(backoff * (2 ** attempt))
    return [None] * len(prompts)


def output_schema(df: DataFrame, prompt_col: str) -> StructType:
    keep = [f for f in df.schema.fields if f.name != prompt_col]
    return StructType(keep + [StructField("reply", StringType(), True),
                              StructField("replied_at", TimestampType(), True)])


def classify_partitions(df: DataFrame, prompt_col: str, model, open_requests: int = DEFAULT_OPEN,
                        attempts: int = DEFAULT_ATTEMPTS, backoff: float = DEFAULT_BACKOFF) -> DataFrame:
    """Replies for every row of ``df``, computed inside the tasks that hold the rows."""
    schema = output_schema(df, prompt_col)
    keep = [f.name for f in schema.fields if f.name not in ("reply", "replied_at")]

    def run(batches):
        import datetime

        import pandas as pd

        for pdf in batches:
            prompts = pdf[prompt_col].tolist()
            replies = [None] * len(prompts)
            stamps = [None] * len(prompts)
            todo = [i for i, p in enumerate(prompts) if isinstance(p, str) and p != ""]

            def ask(i):
                reply = call_with_retries(model, [prompts[i]], attempts, backoff)[0]
                return i, reply, datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)

            with ThreadPoolExecutor(open_requests) as pool:
                for i, reply, now in pool.map(ask, todo):
                    replies[i], stamps[i] = reply, now
            now = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
            stamps = [t or now for t in stamps]
            out = pdf[keep].copy()
            out["reply"] = replies
            out["replied_at"] = pd.to_datetime(stamps)
            yield out

    return df.mapInPandas(run, schema)


def classify(df: DataFrame, prompt_col: str, model, out_path: str, key: str | list[str] = "row_position",
             shards: int | None = None, open_requests: int = DEFAULT_OPEN,
             attempts: int = DEFAULT_ATTEMPTS, backoff: float = DEFAULT_BACKOFF,
             wave_rows: int = 1_000_000) -> DataFrame:
    """Classify the rows of ``df`` not yet in ``out_path`` and append their replies.

    ``key`` names the columns that identify a row from run to run; row positions may
    shift when rows are added, so a natural key is safer.  ``shards`` (default: the
    shuffle partition count) strided shards by ``row_position mod shards`` are the
    parallel workers; each wave of ``wave_rows`` consecutive positions is one committed
    append.  Returns the stored output, an empty table if there never was a row.
    """
    spark = df.sparkSession
    n_shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    todo = df
    if path_exists(spark, out_path):
        done = spark.read.parquet(out_path).select(key).distinct()
        todo = df.join(done, on=key, how="left_anti")
    todo = todo.withColumn("shard", F.pmod(F.col("row_position"), F.lit(n_shards)).cast("int"))
    bounds = todo.agg(F.min("row_position"), F.max("row_position")).first()
    if bounds[0] is not None:
        first, last = int(bounds[0]), int(bounds[1])
        for lo in range(first, last + 1, wave_rows):
            wave = todo.filter(F.col("row_position").between(lo, lo + wave_rows - 1))
            wave = wave.repartitionById(n_shards, "shard")
            out = classify_partitions(wave, prompt_col, model, open_requests, attempts, backoff)
            out.write.mode("append").parquet(out_path)
    if not path_exists(spark, out_path):
        return spark.createDataFrame([], output_schema(todo, prompt_col))
    return spark.read.parquet(out_path)


def _strip_fences(reply):
    return F.regexp_replace(reply, r"```(json)?", "")


def decode_reply_array(reply) -> "F.Column":
    """Elements of a multi-row reply: the JSON array from the first '[' to the last
    ']' (or the whole text), as array<variant>; null when it does not decode."""
    rest = _strip_fences(F.col(reply) if isinstance(reply, str) else reply)
    first = F.instr(rest, "[")
    back = F.locate("]", F.reverse(rest))
    last = F.length(rest) - back + 1
    braced = F.when((first > 0) & (back > 0) & (last >= first),
                    F.substring(rest, first, last - first + 1))
    v = F.coalesce(parse_single(braced), parse_single(rest))
    return F.try_variant_get(v, "$", "array<variant>")


def align_batch_replies(rows: DataFrame, replies: DataFrame, size: int = 10) -> DataFrame:
    """Map the numbered answers of each batch reply back to the batch's rows.

    ``rows``: group_id, row_position (element i of group g is row g*size+i).
    ``replies``: group_id, reply.  Answer i goes to the i-th row; a row without
    an answer object gets [] and confidence 'error', with ``error`` true.
    """
    elems = (replies.select("group_id", F.posexplode(decode_reply_array("reply"))
                            .alias("_idx", "_answer")))
    keyed = rows.withColumn("_idx", (F.col("row_position") - F.col("group_id") * size).cast("int"))
    joined = keyed.join(elems, on=["group_id", "_idx"], how="left")
    ok = is_object(F.col("_answer"))
    empty = F.array().cast("array<string>")
    return joined.select(
        *[c for c in rows.columns],
        F.when(ok, valid_categories(F.col("_answer"))).otherwise(empty).alias("sasb_categories"),
        F.when(ok, confidence_of(F.col("_answer"))).otherwise(F.lit("error")).alias("confidence"),
        (~ok).alias("error"))
