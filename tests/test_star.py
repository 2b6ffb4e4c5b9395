"""The star model gives the segment table back, and gapless numbers have no gaps."""

import pytest
from pyspark.sql import functions as F

from riskbook.operators import numbering
from riskbook.plans import star
from riskbook.plans.publishing import MART_COLUMNS, build_segment_mart
from riskbook.session import fresh_work_dir, latest_version, stored


def test_numbers_have_no_gaps_under_any_partitioning(spark, monkeypatch):
    monkeypatch.setattr(numbering, "PART_ROWS", 50)
    rows = [(None if k % 7 == 0 else k, None if k % 7 else k) for k in range(500)]
    df = spark.createDataFrame(rows, "a long, b long")
    found = [{(r.a, r.b): r.n for r in numbering.numbered(df.repartition(n), ["a", "b"], "n", 1).collect()}
             for n in (1, 5)]
    assert sorted(found[0].values()) == list(range(1, 501)) and found[0] == found[1]
    assert numbering.numbered(df.limit(0), ["a"], "n").count() == 0


def same_rows(left, right):
    columns = sorted(left.columns)
    assert columns == sorted(right.columns)
    return left.select(columns).exceptAll(right.select(columns)).isEmpty() and \
        right.select(columns).exceptAll(left.select(columns)).isEmpty()


def test_the_model_gives_the_table_back(spark, odd_dir):
    counts = {r.table_name: r.n_rows for r in star.build_star_model(spark, odd_dir).collect()}
    out = latest_version(spark, "star-model", odd_dir)
    mart = stored(build_segment_mart(spark, odd_dir), "mart-test")
    assert set(counts) == {star.FACT, *star.DIMENSIONS} and counts[star.FACT] == mart.count()
    for name, columns in star.DIMENSIONS.items():
        assert counts[name] == mart.select(*columns).distinct().count()
    fact = spark.read.parquet(f"{out}/{star.FACT}")
    assert set(fact.columns) == {*map(star.key_of, star.DIMENSIONS), *MART_COLUMNS} - {
        c for columns in star.DIMENSIONS.values() for c in columns}
    assert same_rows(star.read_segment_table(spark, out), mart)


def test_nulls_are_values_and_an_empty_table_works(spark):
    schema = ", ".join(f"{c} string" for columns in star.DIMENSIONS.values() for c in columns) + ", Saldo double"
    width = len(schema.split(","))
    rows = [(None,) * width, (None,) * width, ("a",) + (None,) * (width - 1), ("A",) + ("",) * (width - 2) + (1.0,)]
    for mart in (spark.createDataFrame(rows, schema), spark.createDataFrame([], schema)):
        out = fresh_work_dir(spark, "star-test")
        counts = {r.table_name: r.n_rows for r in star.write_star_model(mart, out).collect()}
        assert counts[star.FACT] == mart.count()
        assert same_rows(star.read_segment_table(spark, out), mart)


def test_a_wrong_key_is_found(spark):
    fact = spark.range(1, 4).select(*[F.col("id").alias(star.key_of(name)) for name in star.DIMENSIONS])
    tables = {name: spark.range(1, 4).withColumnRenamed("id", star.key_of(name)) for name in star.DIMENSIONS}
    star.check_keys(fact, tables)
    for wrong in (spark.range(1, 3), spark.range(2, 5), spark.createDataFrame([(1,), (3,), (3,)], "id long")):
        with pytest.raises(ValueError, match="dim_estado"):
            star.check_keys(fact, tables | {"dim_estado": wrong.withColumnRenamed("id", "id_estado")})
