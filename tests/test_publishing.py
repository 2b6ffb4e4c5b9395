"""The published segment table, the line-to-segment attachment and the
reconciliation of the loaded table with the extract."""

import pytest
from pyspark.sql import functions as F

from riskbook.plans import publishing as pub
from riskbook.session import COMPILED_BYTES, compiled, fresh_work_dir
from riskbook.sources.extracts import read_segment_labels, typed_loans
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_mart_measures_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    mart = pub.build_segment_mart(spark, d)
    assert mart.columns == pub.MART_COLUMNS
    measures = mart.drop("cluster", "cluster_nombre")
    assert_same_rows(measures, duck(pub.SEGMENT_MART_MEASURES_SQL, d), rel=0)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_mart_segments_come_from_lines_and_label_table(spark, request, which):
    d = request.getfixturevalue(which)
    mart = pub.build_segment_mart(spark, d)
    names = {r.cluster: r.cluster_nombre for r in read_segment_labels(spark, d).collect()}
    rows = mart.select("cluster", "cluster_nombre").collect()
    assert len(rows) == typed_loans(spark, d).count()
    assert all(r.cluster in range(4) for r in rows)
    assert all(r.cluster_nombre == names.get(r.cluster) for r in rows)


def test_attach_by_line_keeps_each_lines_segment(spark, small_dir):
    attached = pub.attach_segments_by_line(spark, small_dir)
    assigned = pub.assignments(spark, small_dir)
    assert attached.count() == typed_loans(spark, small_dir).count()
    wrong = (attached.join(assigned.select("line_no", F.col("cluster").alias("c2")), "line_no")
                     .where(F.col("cluster") != F.col("c2")).count())
    assert wrong == 0


def test_attach_by_line_fails_on_a_line_with_two_segments(spark, small_dir):
    loans = typed_loans(spark, small_dir)
    written = pub.assignments(spark, small_dir)
    doubled = written.unionByName(written.limit(1).withColumn("cluster", F.lit(9)))
    labels = read_segment_labels(spark, small_dir)
    with pytest.raises(ValueError, match="2 segments"):
        pub.attach_by_line(loans, doubled, labels)
    missing = written.where(F.col("line_no") != F.lit(loans.first().line_no))
    with pytest.raises(ValueError, match="0 segments"):
        pub.attach_by_line(loans, missing, labels)


def test_every_label_row_names_its_segment(spark):
    labels = spark.createDataFrame([(0, "a"), (7, "far")], "cluster int, cluster_nombre string")
    assert sorted(tuple(r) for r in pub.segment_names(labels).collect()) == [(0, "a"), (7, "far")]


def test_load_repeats_keeps_text_and_survives_a_bad_value(spark):
    # Made-up text with a line break, a quote, a comma and outer blanks.
    text = ' a "b",\nc '
    rows = spark.createDataFrame([(1, text), (2, None)], "n int, text string")
    ddl = "n INT, text STRING"
    for name in ("load-first", "load-second"):
        staged = pub.stage_export(rows, fresh_work_dir(spark, name))
        loaded = pub.load_table(spark, staged, "load_test", ddl)
        assert sorted(tuple(r) for r in loaded.collect()) == [(1, text), (2, None)]
    # As after a restart: the catalog has forgotten the table, its files are still there.
    spark.sql("DROP TABLE load_test")
    assert pub.load_table(spark, staged, "load_test", ddl).count() == 2
    bad = pub.stage_export(spark.createDataFrame([("x", "y")], "n string, text string"),
                           fresh_work_dir(spark, "load-bad"))
    with pytest.raises(Exception):
        pub.load_table(spark, bad, "load_test", ddl)
    assert spark.table("load_test").count() == 2
    assert pub.audit_table(spark, "load_test").first() == (2, 2)


def test_reconciliation_passes(spark, small_dir):
    row = pub.mart_reconciliation(spark, small_dir).first()
    assert row.n_extract_lines == row.n_mart_rows
    assert row.n_extract_customers == row.n_mart_customers
    assert row.passed is True


def test_segments_are_numbered_as_the_label_table_names_them(spark, small_dir):
    rows = pub.segment_label_assignment(spark, small_dir).collect()
    names = {r.cluster: r.cluster_nombre for r in read_segment_labels(spark, small_dir).collect()}
    assert sorted(r.label for r in rows) == [0, 1, 2, 3]
    assert all(r.cluster == r.label and r.cluster_nombre == names[r.label] for r in rows)
    assert sum(r.n_lines for r in rows) == typed_loans(spark, small_dir).count()


def test_tables_are_written_with_code_that_gets_compiled(spark):
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    with pytest.raises(ValueError), compiled(spark):
        assert spark.conf.get(name) == COMPILED_BYTES
        raise ValueError
    assert spark.conf.get(name) == before


def test_mart_joins_whole_lines_once_by_customer(spark, small_dir):
    plan = pub.build_segment_mart(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftOuter") == 2  # with the customers' ratings and the segment names
