"""Each stage of the corpus pipeline on odd rows made up for these tests: null texts, repeated rows and ids, further columns."""

from __future__ import annotations

import random

import pytest

from logweave.llm import decontaminate

pipeline = pytest.importorskip("corpus_pipeline")
SCHEMA = "doc_id long, text string, source string, rate_of_source string"


def prose(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["ka", "lo", "mi", "ten", "sa"], k=rng.randint(2, 4))) for _ in range(words))


ITEM, OTHER = prose(90, 30), prose(91, 30)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([("x", ITEM), ("x", OTHER), (None, prose(92, 30))], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def run(stage, spark, tables, rows) -> list:
    table = spark.createDataFrame([(*r, "s", "r") for r in rows], SCHEMA)
    out = stage(spark, table, tables)
    assert out.columns[:4] == table.columns and stage(spark, table.limit(0), tables).count() == 0
    return sorted(((r.doc_id, r.text) for r in out.collect()), key=str)


def test_every_benchmark_text_is_searched_for(spark, tables):
    rows = [(1, f"{prose(1)} {ITEM}"), (2, f"{OTHER} {prose(2)}"), (3, prose(3)), (None, prose(92, 30)), (None, prose(4)), (5, None), (3, ITEM), (6, f"{ITEM} {OTHER}")]
    assert run(pipeline.drop_contaminated, spark, tables, rows) == sorted([(3, prose(3)), (None, prose(4)), (5, None)], key=str)
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontaminate.contaminated(table, spark.read.parquet(f"{tables}/benchmark.parquet")).collect()
    assert sorted(((r.id, r.item) for r in found), key=str) == sorted([(1, "x"), (2, "x"), (3, "x"), (6, "x"), (None, None)], key=str)


def test_different_texts_with_one_id_stay(spark, tables):
    rows = [(1, prose(1)), (1, prose(1)), (1, prose(5)), (2, prose(1)), (3, prose(3)), (None, prose(3)), (4, None), (5, "")]
    assert run(pipeline.drop_near_duplicates, spark, tables, rows) == sorted(
        [(1, prose(1)), (1, prose(5)), (3, prose(3)), (None, prose(3)), (4, None)], key=str)


def test_other_stages_keep_odd_rows(spark, tables):
    # A made-up mail address.
    rows = [(1, "write to a.b@example.org"), (1, None), (None, ""), (2, prose(2))]
    assert run(pipeline.mask_personal_data, spark, tables, rows) == sorted([(1, "write to [EMAIL]"), *rows[1:]], key=str)
    assert set(run(pipeline.mix_sources, spark, tables, rows)) <= set(rows)
    assert len(run(pipeline.keep_good, spark, tables, rows)) in (0, 1, len(rows))
