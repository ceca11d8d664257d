"""Judging single CSV records, on invented files."""

from __future__ import annotations

import os
import tempfile

from starmart import schemas as S
from starmart.sources.tolerant_ingest import read_judged

RECORDS = {
    '1,"Tea, ""green""",x': None, "2,Tea": "fields", "3,Tea,x,y": "fields", "x,Tea,y": "type", f"5,{'é' * 26},x": "width",
    f"6,{'é' * 25},\\N": None, "7": "fields", '"8","",""': None, "99999999999999999999,a,b": "type", '9,"two\nlines",x': None,
}


def test_reasons_and_texts(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join(["Id,Name,Text", *RECORDS]) + "\n")
    judged = read_judged(spark, folder, S.CATEGORIES, multi_line=True).collect()
    assert {r.row_text: r.reason for r in judged} == RECORDS and len(judged) == len(RECORDS)
    good = {r.row.category_id: tuple(r.row)[1:] for r in judged if r.reason is None}
    assert good == {1: ('Tea, "green"', "x"), 6: ("é" * 25, None), 8: ("", ""), 9: ("two\nlines", "x")}
    assert {r.row_key for r in judged} == {"1", "2", "3", "x", "5", "6", "7", "8", "99999999999999999999", "9"}
    assert all(r.source_file.endswith("a.csv") for r in judged)
