"""Near duplicates, benchmark search, source mix and languages on small invented documents."""

from __future__ import annotations

import random
from array import array

from pyspark.sql import functions as F

from starmart.llm import near_duplicates
from starmart.llm.benchmark_overlap import benchmark_matches
from starmart.llm.language_id import keep_identified, language_of, train
from starmart.llm.near_duplicates import near_duplicate_groups
from starmart.llm.source_mix import mix_sources, word_count

SCHEMA = "doc_id bigint, text string, source string, size int"


def near_copies() -> list[tuple]:
    """Invented texts: eight originals, each with copies that change ever more words."""
    rnd = random.Random(3)
    rows = [(None, None), (900, ""), (901, "one"), (902, "ONE"), (903, None)]
    for k in range(8):
        words = [f"w{rnd.randrange(400)}" for _ in range(120)]
        for i in range(9):
            changed = [w if rnd.random() > i / 100 else f"x{rnd.random()}" for w in words]
            rows.append((100 * k + i, " ".join(changed)))
    return [(i, t, f"s{(i or 0) % 3}", 1) for i, t in rows]


def plain_groups(rows: list[tuple]) -> dict:
    sets = {}
    for i, text, *_ in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w)} if len(w) == 1 else set(zip(w, w[1:]))
    group = {i: i for i in sets if i is not None}
    for _ in group:
        for a in group:
            for b in group:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return group | {None: None}


def test_near_duplicate_groups(spark):
    rows = near_copies()
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), words=2).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == plain_groups(rows)
    assert all(r["kept"] == (r["doc_id"] is not None and r["doc_id"] == r["component_id"]) for r in got)


def test_clusters_cut_into_blocks(spark, monkeypatch):
    """Invented versions of one text, in a cluster larger than a block and with members outside its main group."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    monkeypatch.setattr(near_duplicates, "SHARED", 3)
    rnd, rows = random.Random(3), []
    for i in range(90):
        words = [f"w{k}" for k in range(60)]
        for _ in range(rnd.choice([0, 1, 2, 3, 5])):
            words[rnd.randrange(60)] = f"x{rnd.randrange(10**6)}"
        rows.append((i, " ".join(words), "s", 1))
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), words=2).collect()
    expected = plain_groups(rows)
    assert {r["doc_id"]: r["component_id"] for r in got} == {i: expected[i] for i, *_ in rows}


def packed(symbols: list[int]) -> bytearray:
    return bytearray(array("H", symbols).tobytes())


def test_every_pair_within_the_radius_meets(spark):
    """Invented signatures: each pair differs in exactly RADIUS symbols, dealt so that only one chunk has fewer than two."""
    rnd, rows = random.Random(8), []
    chunks, width = near_duplicates.CHUNKS, near_duplicates.WIDTH
    for k in range(60):
        signature = [rnd.randrange(2**16) for _ in range(chunks * width)]
        near = list(signature)
        for chunk in range(chunks):
            for at in rnd.sample(range(width), 1 if chunk == k % chunks else 2):
                near[chunk * width + at] ^= 1
        assert sum(a != b for a, b in zip(signature, near)) == near_duplicates.RADIUS
        rows += [(2 * k, 2 * k, packed(signature)), (2 * k + 1, 2 * k + 1, packed(near))]
    classes = spark.createDataFrame(rows, "class bigint, key bigint, signature binary")
    assert {r["class"]: r["cluster"] for r in near_duplicates._clusters(classes).collect()} == {i: i - i % 2 for i in range(120)}


def test_near_classes_behind_an_unlike_one(spark, monkeypatch):
    """Invented signatures: all share their first chunk, 2k and 2k + 1 are near each other, and 1 is near none."""
    rnd, rows = random.Random(5), []
    width, size = near_duplicates.WIDTH, near_duplicates.CHUNKS * near_duplicates.WIDTH
    start = [rnd.randrange(256) for _ in range(width)]
    for k in range(1, 13):
        signature = start + [rnd.randrange(256) for _ in range(size - width)]
        # Two differences in every other chunk leave the first one as the only key in common.
        near = [s ^ (i >= width and i % width < 2) for i, s in enumerate(signature)]
        rows += [(2 * k, 2 * k, packed(signature)), (2 * k + 1, 2 * k + 1, packed(near))]
    rows.append((1, 1, packed(start + [rnd.randrange(256) for _ in range(size - width)])))
    classes = spark.createDataFrame(rows, "class bigint, key bigint, signature binary")
    for block in (near_duplicates.BLOCK, 4):
        monkeypatch.setattr(near_duplicates, "BLOCK", block)
        got = {r["class"]: r["cluster"] for r in near_duplicates._clusters(classes).collect()}
        assert got == {i: i - i % 2 for i in range(2, 26)}


def test_benchmark_matches(spark):
    item = " ".join(f"b{i}" for i in range(40))
    other = " ".join(f"c{i}" for i in range(300))
    docs = [(1, f"{other} {item.upper()} {other}"), (2, other), (3, item.replace("b20 ", "new ")), (4, None), (5, " ".join(item.split()[:20])), (None, item),
            (6, item.rsplit(" ", 2)[0])]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id bigint, text string")
    got = benchmark_matches(spark.createDataFrame(docs, "doc_id bigint, text string"), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["first_word"]) for r in got if r["similarity"] == 1} == {(1, 7, 300), (None, 7, 0)}
    assert {r["doc_id"]: r["similarity"] for r in got}[6] == 34 / 36


def test_source_mix(spark):
    rows = [(i, "w " * (i % 40), "abc"[i % 3] if i % 50 else None, 5) for i in range(3000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_sources(docs, word_count("text"), F.xxhash64("doc_id"))
    sums = mixed.groupBy("row.source", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")).collect()
    assert len(sums) == 4 and all(abs(r["taken"] - r["target"]) <= 80 and r["most"] <= 3 for r in sums)
    assert mixed.count() == 3000 and mix_sources(docs.limit(0), word_count("text"), F.col("doc_id")).count() == 0


def test_languages(spark):
    rows = [(f"the old house and the {i} trees", "en") for i in range(30)] + [(f"das alte haus und die {i} wälder", "de") for i in range(30)]
    model = train(spark.createDataFrame([*rows, *[rows[0]] * 500, (None, "en"), ("x", None)], "text string, lang string"))
    asked = spark.createDataFrame([("the house",), ("die wälder",), ("12 34",), (None,)], "text string")
    assert [r[0] for r in asked.select(language_of(model)["lang_pred"]).collect()] == ["en", "de", "und", "und"]


def test_many_languages(spark):
    """Invented languages, each with words of its own; none is left out."""
    rows = [(" ".join(f"{chr(97 + k % 26)}{chr(97 + k // 26)}{c}" for c in "aeiou"), f"l{k}") for k in range(250)]
    model = train(spark.createDataFrame(rows, "text string, lang string"))
    assert len(model.languages) == 250


def test_documents_stay_without_a_language_to_learn(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12", None), (3, None, None)], "doc_id bigint, text string, lang string")
    assert [r["doc_id"] for r in keep_identified(spark, docs, "").collect()] == [1]
