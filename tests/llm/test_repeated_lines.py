"""Repeated passages against a plain search of all runs of lines."""

from __future__ import annotations

import pytest

from starmart.llm.repeated_lines import delete_repeats
from tests.conftest import data_dir


def plain(rows: list[tuple[int, str | None]], least: int = 50) -> dict[int, str | None]:
    """Deletes every run of lines with `least` words whose lines stand together at an earlier place."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        lines = (text or "").split("\n")
        gone = set()
        for i in range(len(lines)):
            n = 0
            for j in range(i, len(lines)):
                n += len(lines[j].encode().split())
                run = tuple(lines[i : j + 1])
                if n >= least and run in seen:
                    gone.update(range(i, j + 1))
                elif n >= least:
                    seen.add(run)
        out[doc_id] = None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone)
    return out


def test_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("doc_id", "text")
    got = {r["doc_id"]: r["text"] for r in delete_repeats(docs).collect()}
    want = plain([tuple(r) for r in docs.collect()])
    assert {k for k in want if got[k] != want[k]} == set()


def test_invented_passages(spark):
    long, short = " ".join(f"w{i}" for i in range(60)), "a few words"
    lines = [" ".join(f"{c}{i}" for i in range(9)) for c in "abcdefgh"]
    rows = [(1, f"{short}\n{long}\nx"), (2, f"y\n{long}\n{short}"), (3, f"{long}\nnew\n{long}"), (4, "\n".join(lines)),
            (5, "\n".join(["start", *lines[1:], "end"])), (6, "\n".join(lines[:5])), (7, None), (8, ""), (9, f"{short}\n{short}")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, lines int")
    got = {r["doc_id"]: r["text"] for r in delete_repeats(docs).collect()}
    assert got == plain(rows) | {3: "new"}
    twice = docs.unionAll(docs.withColumn("doc_id", docs["doc_id"] * 0))
    assert delete_repeats(twice).count() == 2 * len(rows)


def test_passages_that_open_with_a_common_line(spark):
    """Invented: documents share a line of 30 words, and some of them a passage of 54 words that starts with it."""
    common, more = " ".join(f"c{i}" for i in range(30)), " ".join(f"m{i}" for i in range(24))
    rows = [(i, f"{common}\nown {i}") for i in range(20)] + [(i, f"own {i}\n{common}\n{more}\nend {i}") for i in range(20, 70)]
    # The longer passage here is held by one earlier document only, its first line by others.
    long = " ".join(f"l{i}" for i in range(55))
    rows += [(70, f"{long}\nx"), (71, f"{long}\nten more words"), (72, f"y\n{long}\nten more words\nz")]
    got = {r["doc_id"]: r["text"] for r in delete_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == plain(rows)
    assert got[69] == "own 69\nend 69" and got[72] == "y\nz"


@pytest.mark.parametrize("name", ["odd"])
def test_every_row_returns(spark, name):
    docs = spark.read.parquet(f"{data_dir(name)}/documents.parquet")
    assert delete_repeats(docs).count() == docs.count()
    assert delete_repeats(docs.limit(0)).count() == 0


def test_passages_with_blank_and_repeated_lines(spark):
    """Invented passages whose lines recur within them, with many blank lines between."""
    song = "\n".join(["la la la la la", "", "", "one two three four"] * 8)
    rows = [(1, f"a b\n{song}"), (2, f"{song}\n\nc d"), (3, "\n" * 60 + song), (4, "\n" * 70), (5, "la la la la la\n" * 30)]
    got = {r["doc_id"]: r["text"] for r in delete_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == plain(rows)
