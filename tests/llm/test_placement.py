"""Even and stable placement on shards."""

from collections import Counter

import pytest

from nearfield.llm import placement, queries


def test_table_is_even_and_stable():
    shards = [f"s{k}" for k in range(10)]
    owner = placement.lookup_table(shards, 1009)
    assert max(Counter(owner).values()) - min(Counter(owner).values()) <= 1
    fewer = placement.lookup_table(shards[:9], 1009)
    moved = sum(a != b for a, b in zip(owner, fewer) if a != 9)
    assert moved < 0.2 * 1009
    for wrong in (([], 7), (["a", "a"], 7), (["a"], 8), (["a", "b", "c"], 2)):
        with pytest.raises(ValueError):
            placement.lookup_table(*wrong)


def test_place_and_write(spark, documents, fresh_dir):
    docs = documents([(i, f"text {i}") for i in range(2000)] + [(7, "again"), (None, "x"), (None, None)])
    placed = placement.place(docs, [f"s{k}" for k in range(8)], slots=1009)
    rows = placed.collect()
    assert placed.columns == docs.columns + ["shard"] and len(rows) == 2003
    assert len({r.shard for r in rows if r.doc_id == 7}) == 1
    assert min(Counter(r.shard for r in rows).values()) > 180
    placement.write_shards(placed, fresh_dir + "/out")
    back = spark.read.parquet(fresh_dir + "/out")
    assert sorted(map(str, back.select(placed.columns).collect())) == sorted(map(str, rows))
    assert placement.place(documents([]), ["a"]).collect() == []


def test_whole_documents_are_placed(spark, documents, tmp_path):
    docs = documents([(1, "some text", "en", "web"), (2, None, None, None)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    placed = queries.placed_documents(spark, str(tmp_path))
    assert placed.columns == [*docs.columns, "shard"]
    assert sorted(placed.drop("shard").collect()) == sorted(docs.collect())
