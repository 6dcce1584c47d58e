"""Hot groups: many copies of one row are generated and sorted by several tasks."""

from collections import Counter

from pyspark.sql import functions as F

from trellis.operators import hierarchy
from trellis.operators.ordinal import sorted_positions, stored_positions
from trellis.plans import extracts


def test_repeat_rows_keeps_every_copy_and_spreads_a_hot_row(spark):
    df = spark.createDataFrame([("a", 1), ("b", 8), ("c", 9), ("hot", 70), ("d", 16)], "k string, n long")
    out = hierarchy.repeat_rows(df, "n", chunk=8)
    assert out.columns == ["k"]
    assert Counter(r["k"] for r in out.collect()) == {"a": 1, "b": 8, "c": 9, "hot": 70, "d": 16}
    tasks = out.where(F.col("k") == "hot").select(F.spark_partition_id().alias("p")).distinct().count()
    assert tasks > 1


def test_identical_rows_are_sorted_and_positioned_across_ranges(spark):
    # 400 copies of one row, told apart by their copy index, and two other rows.
    rows = [("x", 1, i) for i in range(400)] + [("a", 2, 0), ("z", 0, 0)]
    df = spark.createDataFrame(rows, "code string, v int, copy int").repartition(4)
    ordered = extracts.sort_for_export(df, "code", tie=["copy"])
    assert ordered.columns == ["code", "v"]
    assert [tuple(r) for r in ordered.collect()] == [("a", 2)] + [("x", 1)] * 400 + [("z", 0)]
    # Tiny inputs are otherwise merged into one partition by adaptive execution.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = ordered.where(F.col("code") == "x").select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert parts > 1
    order = [F.col(c).asc_nulls_last() for c in ("code", "v", "copy")]
    positioned = sorted_positions(df, order, "pos")
    got = sorted((r["pos"], r["code"]) for r in positioned.collect())
    assert [p for p, _ in got] == list(range(1, 403))
    assert got[0][1] == "a" and got[-1][1] == "z"


def test_a_table_stored_sorted_is_numbered_without_sorting_it_again(spark, tmp_path):
    path = str(tmp_path / "sorted")
    rows = [((i * 7919) % 3000 // 3,) for i in range(3000)]
    spark.createDataFrame(rows, "v int").repartition(5).repartitionByRange(6, "v").sortWithinPartitions("v").write.parquet(path)
    numbered = stored_positions(spark.read.parquet(path), "pos")
    assert "rangepartitioning" not in numbered._jdf.queryExecution().toString()
    assert [r.v for r in numbered.orderBy("pos").collect()] == sorted(v for v, in rows)
    assert sorted(r.pos for r in numbered.collect()) == list(range(1, 3001))
    # Numbers count the whole table, whatever is asked of it afterwards.
    assert sorted(r.pos for r in numbered.where("v = 500").collect()) == [1501, 1502, 1503]
