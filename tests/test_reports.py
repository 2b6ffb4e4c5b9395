"""Reports with known answers on small made-up rows, and where jobs keep outputs."""

import datetime as dt

from riskbook.operators import bureau, profiling
from riskbook.operators import segments as seg
from riskbook.session import latest_version, new_version, publish


def test_values_on_an_edge_fall_in_the_bin_above(spark):
    rows = spark.createDataFrame([(float(v),) for v in range(67)], "x double")
    bins = profiling.histogram(rows, "x", 60).collect()
    for b in bins:
        closed = b.bin == 59
        assert b.n == sum(b.lower <= v and (v < b.upper or closed) for v in range(67)), b
    assert sum(b.n for b in bins) == 67


def test_lines_of_unreadable_months_are_never_late(spark):
    day = dt.datetime(2024, 12, 2)
    rows = [("a", "abcdef", day), ("a", "202413", day), ("a", "202411", day), ("a", "2024", day)]
    found = {r.Periodo: (r.n_lines, r.n_late) for r in bureau.late_lines(spark.createDataFrame(
        rows, "Entidad_Financiera string, Periodo string, Fecha_Reporte timestamp")).collect()}
    assert found == {"abcdef": (1, 0), "202413": (1, 0), "202411": (1, 1), "2024": (1, 0)}


def test_lenders_per_debtor_count_each_lender_once(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (1, None), (None, "a")]
    found = bureau.lenders_per_debtor_approx(
        spark.createDataFrame(rows, "Sbs_id long, Entidad_Financiera string")).collect()
    assert [tuple(r) for r in found] == [(1, 2, 4)]


def test_frequent_debtors_among_many(spark):
    """Few counters over many more debtors: two hold a twelfth each, the others a line or two."""
    rows = spark.range(0, 12_000, 1, 5).selectExpr(
        "CASE WHEN id % 12 = 0 THEN 7 WHEN id % 12 = 5 THEN NULL WHEN id % 12 = 9 THEN 8 ELSE id % 7001 + 100 END AS Sbs_id")
    found = {r.Sbs_id: r.n_lines_est for r in bureau.frequent_debtors(rows, share=0.05, slack=0.04).collect()}
    assert set(found) == {7, 8}
    assert all(1000 - 0.01 * 11_000 <= n <= 1000 for n in found.values())
    assert bureau.frequent_debtors(rows.limit(0)).count() == 0


def test_segment_sizes_count_lines(spark):
    rows = spark.createDataFrame([(i, i % 3) for i in range(8)], "line_no long, cluster int")
    sizes = {r[0]: r[1] for r in seg.segment_sizes(rows).collect()}
    assert sizes == {0: 3, 1: 3, 2: 2}


def test_readers_see_only_the_newest_complete_version(spark):
    source = "/made/up/source"
    assert latest_version(spark, "version-test", source) is None
    first = publish(spark.range(3), "version-test", source)
    found = latest_version(spark, "version-test", source)
    assert first.count() == 3 and found
    spark.range(9).write.parquet(new_version(spark, "version-test", source) + "/rows")  # never completed
    assert latest_version(spark, "version-test", source) == found
    publish(spark.range(5), "version-test", source)
    assert spark.read.parquet(latest_version(spark, "version-test", source) + "/rows").count() == 5
