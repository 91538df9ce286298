"""Small corpora for the text operators.  All texts, names and secrets are made up."""

from __future__ import annotations

import random
import re

import pytest

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts() -> list[str | None]:
    """Odd texts: null, empty, blank, other scripts, copies, near copies and a very long one."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdefgh", k=draw.randint(1, 7))) for _ in range(400)] + ["The", "é", "ñandú", "中文"]
    prose = lambda n: "".join(draw.choice(vocabulary) + draw.choice([" ", " ", " ", ". ", "\n"]) for _ in range(n))
    passage = prose(50).strip()
    base = prose(300)
    texts = [None, "", " \t\n\r\x0b\x0c ", "one", "a\x85b c\x1cd", "&&& *** " * 30, "same words " * 60, None, ""]
    texts += [prose(draw.randint(1, 400)) for _ in range(60)]
    texts += [prose(40) + passage + prose(draw.randint(0, 60)) for _ in range(4)]
    texts += [base, base, base, base.replace(" ", "  "), base + " more", base.upper(), prose(20_000), passage + " " + passage]
    return texts


@pytest.fixture(scope="session")
def corpus(spark, tmp_path_factory):
    """A folder with documents and labels, and the texts by id."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = dict(zip(range(0, 10_000, 7), made_up_texts()))
    rows = [(i, t, "xx", [None, "b", "a", "é", "hot", "hot", "hot"][k % 7], len(t or ""))
            for k, (i, t) in enumerate(texts.items())]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int("&&&" not in (t or "&&&")), 0) for i, t in texts.items() if i % 2 == 0]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts


@pytest.fixture(scope="session")
def odd_rows(spark):
    """Repeated rows, nulls in every column, and columns named like those that operators add."""
    text = "the quick brown fox jumps over the lazy dog again and again until night falls on the old town square"
    rows = [(1, text, "s", 5, 1, "x"), (1, text, "s", 5, 1, "x"), (None, text, None, None, None, None),
            (None, None, "s", None, 2, "y"), (2, None, None, 0, 3, "z"), (3, "", "s", 0, 4, "w")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, size long, score string")


@pytest.fixture(scope="session")
def no_rows(odd_rows):
    return odd_rows.limit(0)
