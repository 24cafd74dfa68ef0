"""The mix meets its targets where ids and whole rows repeat."""

from __future__ import annotations

from innkeep.llm import source_mix


def test_equal_rows_and_null_ids_stay_near_the_target(spark):
    # Source a repeats one text without an id, b has different texts of one size without ids.
    long = [(None, "w " * 1000, "a")] * 60 + [(None, f"v{i} " + "w " * 999, "b") for i in range(60)]
    made = long + [(i, "x " * 700, "c") for i in range(100)]
    docs = spark.createDataFrame(made, "doc_id bigint, text string, source string")
    found = source_mix.mix_sources(docs).groupBy("source").agg({"taken": "sum", "target": "max"}).collect()
    assert len(found) == 3
    for row in found:
        assert abs(row["sum(taken)"] - row["max(target)"]) <= 1000, row
