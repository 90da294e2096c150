"""Texts, pages and conversations with very many parts, which only methods in linear time finish."""

from __future__ import annotations

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tessera.llm.chat import conversation_digests
from tessera.llm.credentials import find_secrets
from tessera.llm.pages import main_text
from tessera.llm.tables import running

LONG = "It was the best of times and it was the worst of times for all of us in the city that we had known as children."


@pytest.mark.parametrize(("combine", "plain"), [(lambda a, b: a + b, lambda a, b: a + b), (lambda a, b: F.greatest(a, b), max)])
def test_running_results(spark, combine, plain):
    rng = random.Random(1)
    rows = [([rng.randint(0, 99) for _ in range(n)],) for n in (0, 1, 2, 3, 4, 5, 9, 10, 16, 17, 1000)]
    found = spark.createDataFrame(rows, "x array<int>").select("x", running(F.col("x"), combine).alias("r")).collect()
    assert all(r.r == list(accumulate(r.x, plain)) for r in found) and len(found) == len(rows)


def test_many_turns(spark):
    n = 30_000
    turns = spark.range(n).select(F.lit(1).cast("long").alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 1, "assistant").otherwise("user").alias("role"), F.lit("<|é").alias("text"))
    row = conversation_digests(turns).first()
    assert (row.n_turns, row.loss_chars) == (n, 3 * n // 2)


def test_many_secrets_in_one_text(spark):
    # Made-up keys: known ones, and random ones of letters only, side by side.
    rng = random.Random(2)
    parts = []
    for i in range(20_000):
        parts.append("".join(rng.choices("0123456789abcdef", k=24)) if i % 2 else "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", k=31)))
    spans = find_secrets(spark.createDataFrame([(1, " ".join(parts))], "doc_id long, text string")).first().spans
    assert sum(s["kind"] == 2 for s in spans) == 10_000
    letters = [s for s in spans if s["kind"] == 3]
    assert len(letters) > 9_000 and all(s["end"] - s["start"] == 31 and s["start"] % 57 == 0 for s in letters)


def test_random_tokens_never_overlap_known_formats(spark):
    # Made-up credentials: a known span that begins before, inside and behind a random-looking token.
    key = "zT9qLw2XvB7nRk4YpD8sHf3JmC6g"
    texts = [f"token={key}.{key}", f"{key}_password={key}", f"{key} {'ab12' * 8} {key}", f"secret: x {key}"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s["start"], s["end"]) for s in r.spans if s["kind"] == 3] for r in find_secrets(rows).collect()}
    assert found == {0: [], 1: [], 2: [(0, 28), (62, 90)], 3: [(10, 38)]}


def test_large_pages():
    cells = "<table>" + "<tr><td>a<td>b" * 100_000 + "</table>"
    assert main_text(f"<article><p>{LONG}</p>{cells}</article>").startswith(LONG + "\n\na\n\nb")
    assert main_text(f"<article><p>{LONG}</p></article>" + "<a " * 200_000) == LONG
    assert main_text("<article>" + f"<div>{LONG}<div>x" * 20_000) == "\n\n".join([LONG, "x"] * 20_000)


def test_unclosed_comments_hide_the_rest():
    assert main_text(f"<article><p>{LONG}</p><!-- <p>{LONG}</p>") == LONG
    assert main_text(f"<article><p>{LONG}</p><!-- {LONG}") == LONG


def test_cells_without_end_tags_stay_in_their_own_table():
    inner = f"<table><tr><td>{LONG}<td class='sidebar'><nav>menu</nav><tr><td>End.</table>"
    assert main_text(f"<table><tr><td>{inner}<td>{LONG}</table>") == f"{LONG}\n\nEnd.\n\n{LONG}"
