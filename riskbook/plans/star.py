"""The published segment table as a star model, the form that the dashboard reads.

One fact table holds a row for every row of the segment table, with its measures
and a key into each of six dimension tables; a dimension has one row for each
combination of its columns. Nulls count as values, so every fact has all six keys,
and joining the tables by their keys gives the segment table back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.operators.numbering import numbered
from riskbook.plans.publishing import build_segment_mart
from riskbook.session import complete_version, new_version, stored

FACT = "fact_prestamo"
#: Each dimension's columns. Its key is named after it, with ``id`` for ``dim``.
DIMENSIONS = {
    "dim_segmento": ("cluster", "cluster_nombre"),
    "dim_calificacion": ("Calificacion_Sbs_Texto", "Calificacion_Sbs_Cod"),
    "dim_estado": ("Estado_Credito",),
    "dim_producto": ("Tipo_Prestamo",),
    "dim_ubicacion": ("Desc_Unidad_Ejecutora", "Desc_Lugar_Emision"),
    "dim_cliente": ("Cliente", "Sexo", "Peor_Calificacion_Rcc"),
}


def key_of(dimension: str) -> str:
    return "id" + dimension.removeprefix("dim")


def _with_key(rows: DataFrame, dimension: str, table: DataFrame) -> DataFrame:
    """``rows`` with a dimension's key in place of its columns. Both sides come from
    storage, so small tables are broadcast by their size and a combination that holds
    much of the book is split by adaptive execution."""
    columns = DIMENSIONS[dimension]
    other = table.select(key_of(dimension), *[F.col(c).alias(f"_{c}") for c in columns])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns])
    return rows.join(other, same, "left").drop(*columns, *[f"_{c}" for c in columns])


def check_keys(fact: DataFrame, dimensions: dict[str, DataFrame]) -> None:
    """Raises ValueError unless every key of ``fact`` has exactly one row in its
    dimension. Keys run from 1 without gaps, so one pass over each table tells."""
    ranges = fact.agg(*[
        figure.alias(f"{part}{key_of(name)}") for name in dimensions for part, figure in (
            ("absent_", F.count_if(F.col(key_of(name)).isNull())), ("low_", F.min(key_of(name))),
            ("high_", F.max(key_of(name))))]).first()
    for name, table in dimensions.items():
        key = key_of(name)
        rows, distinct, low, high = table.agg(F.count("*"), F.count_distinct(key), F.min(key), F.max(key)).first()
        if rows and (distinct != rows or low != 1 or high != rows):
            raise ValueError(f"{name}: {key} does not number its {rows} rows")
        if ranges[f"absent_{key}"] or ranges[f"low_{key}"] is not None and not 1 <= ranges[f"low_{key}"] <= ranges[
                f"high_{key}"] <= rows:
            raise ValueError(f"{FACT}: {key} holds values that {name} does not")


def write_star_model(mart: DataFrame, out: str) -> DataFrame:
    """Write the seven tables under ``out``, each in place of any earlier copy, and
    check the keys. Returns (table_name, n_rows)."""
    spark = mart.sparkSession

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.mode("overwrite").parquet(f"{out.rstrip('/')}/{name}")
        return spark.read.parquet(f"{out.rstrip('/')}/{name}")

    fact = mart = stored(mart, "mart")
    tables = {}
    for name, columns in DIMENSIONS.items():
        rows = stored(mart.select(*columns).distinct(), name)
        tables[name] = written(numbered(rows, list(columns), key_of(name), first=1).select(key_of(name), *columns), name)
        fact = _with_key(fact, name, tables[name])
    keys = [key_of(name) for name in DIMENSIONS]
    fact = written(fact.select(*keys, *[c for c in fact.columns if c not in keys]), FACT)
    check_keys(fact, tables)
    counts = [(name, table.count()) for name, table in {FACT: fact, **tables}.items()]
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")


def read_segment_table(spark: SparkSession, out: str) -> DataFrame:
    """The segment table, joined up from the star model under ``out``."""
    rows = spark.read.parquet(f"{out.rstrip('/')}/{FACT}")
    for name in DIMENSIONS:
        rows = rows.join(spark.read.parquet(f"{out.rstrip('/')}/{name}"), key_of(name)).drop(key_of(name))
    return rows


def build_star_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The star model of the segment table. Its tables become the job's newest
    version for this source folder."""
    version = new_version(spark, "star-model", data_dir)
    counts = write_star_model(build_segment_mart(spark, data_dir), version)
    complete_version(spark, version)
    return counts
