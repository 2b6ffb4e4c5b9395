"""The reader of delivered text files: quoted fields, line breaks and numbering
equal Python's own reader, however the files are split."""

import csv
import random

import pytest

from riskbook.session import fresh_work_dir
from riskbook.sources import delimited
from riskbook.sources.delimited import read_delimited_extract, write_delimited_extract

# Made-up fields with everything that needs quotes.
FIELDS = ["a", "", "x;y", 'say "hi"', "two\nlines", "\n", '"', '";\n"', " padded ", "Ñandú", "a\r\nb", "1,5", "''", "NA"]


def delivered(folder, files, line_end="\n"):
    """Write files of random records; returns the records in order."""
    draw, records = random.Random(4), []
    folder.mkdir()
    for k, n in enumerate(files):
        rows = [[draw.choice(FIELDS) for _ in range(3)] for _ in range(n)]
        with open(folder / f"part-{k}.csv", "w", encoding="latin-1", newline="") as out:
            csv.writer(out, delimiter=";", lineterminator=line_end).writerows([["one", "two; 2", "three"], *rows])
        records += rows
    return records


@pytest.mark.parametrize("split", [64, 1000, 1 << 27])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_are_whole_and_numbered_for_any_split(spark, tmp_path, split, line_end):
    records = delivered(tmp_path / "in", [60, 0, 1, 25], line_end)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        found = read_delimited_extract(spark, str(tmp_path / "in"), columns=["three", "two; 2", "one"]).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = [(r.line_no, r["one"], r["two; 2"], r["three"]) for r in sorted(found, key=lambda r: r.line_no)]
    assert got == [(k + 1, *(field or None for field in row)) for k, row in enumerate(records)]


def file_of(folder, text):
    folder.mkdir()
    (folder / "in.csv").write_bytes(text.encode("latin-1"))
    return str(folder)


def test_records_of_other_lengths(spark, tmp_path):
    short = file_of(tmp_path / "short", 'a;b;c\n1;2\n\n"x;y";;\n')
    assert [tuple(r) for r in read_delimited_extract(spark, short).orderBy("line_no").collect()] == [
        (1, "1", "2", None), (2, "x;y", None, None)]
    long = file_of(tmp_path / "long", 'a;b\n1;2\n"x;y";2;\n')
    with pytest.raises(Exception, match="record 2 has more than 2 fields"):
        read_delimited_extract(spark, long).select("line_no").collect()


def test_broken_files_fail(spark, tmp_path, monkeypatch):
    two = tmp_path / "two"
    file_of(two, "a;b\n1;2\n")
    (two / "other.csv").write_text("b;a\n1;2\n")
    with pytest.raises(ValueError, match="different headers"):
        read_delimited_extract(spark, str(two))
    with pytest.raises(ValueError, match="no header"):
        read_delimited_extract(spark, file_of(tmp_path / "none", ""))
    with pytest.raises(ValueError, match="not in the extract"):
        read_delimited_extract(spark, file_of(tmp_path / "few", "a;b\n1;2\n"), columns=["c"])
    open_quote = file_of(tmp_path / "open", 'a;b\n"1;2\n' + "3;4\n" * (delimited.MAX_RECORD_LINES + 5))
    with pytest.raises(Exception, match="a quote is not closed"):
        read_delimited_extract(spark, open_quote).collect()


def test_what_is_written_reads_back(spark):
    rows = [(k, *(f or None for f in (FIELDS[k % len(FIELDS)], FIELDS[-k % len(FIELDS)]))) for k in range(1, 60)]
    path = write_delimited_extract(spark.createDataFrame(rows, "line_no long, a string, b string"),
                                   fresh_work_dir(spark, "written-text"), files=3)
    assert sorted(map(tuple, read_delimited_extract(spark, path).collect())) == rows


def test_a_delivered_report_is_typed(spark, tmp_path):
    from riskbook.plans.publishing import ingest_bureau_delivery

    # A made-up report with its columns in another order.
    path = file_of(tmp_path / "report", 'Saldo;Fecha_Reporte;Codigo_Cliente_Sbs;Periodo\n'
                   ' 12.50 ;2024-11-30 23:59:59.000001;0012.0;202411\n-;;"";202411\n')
    found = ingest_bureau_delivery(spark, path).orderBy("line_no").selectExpr(
        "line_no", "Saldo", "string(Fecha_Reporte)", "Sbs_id", "Periodo").collect()
    assert [tuple(r) for r in found] == [(1, 12.5, "2024-11-30 23:59:59.000001", 12, "202411"),
                                         (2, None, None, None, "202411")]
