"""The stages of the corpus pipeline on small made-up rows with null and repeated ids."""

import os

import pytest

import corpus_pipeline as pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, extra int"
PASSAGE = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, "en", "x", len(text or ""), 7) for i, text in rows], DOCUMENTS)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def kept(stage, spark, docs, tables):
    found = stage(spark, docs, tables)
    assert found.columns[:len(docs.columns)] == docs.columns
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=repr)


def test_one_row_of_each_group_stays(spark, tables):
    one, two = "a b c d e f g h i j", "k l m n o p q r s t"
    rows = [(None, one), (None, one), (3, two), (3, two), (3, "u v w x y z 1 2 3"), (5, None), (None, "")]
    found = kept(pipeline.drop_near_duplicates, spark, documents(spark, rows).coalesce(1), tables)
    assert found == sorted([rows[0], rows[2], rows[4], rows[5]], key=repr)


def test_only_contaminated_rows_go(spark, tables):
    rows = [(None, f"x {PASSAGE} y"), (None, "clean one"), (4, f"{PASSAGE}"), (4, "clean two"), (4, "clean two"), (6, None)]
    found = kept(pipeline.drop_contaminated, spark, documents(spark, rows), tables)
    assert found == sorted([rows[1], *rows[3:]], key=repr)


def test_secrets_are_masked_and_lengths_follow(spark, tables):
    # A made-up credential.
    rows = [(None, "my password=abcdefgh12 here"), (1, None), (1, "plain"), (1, "plain")]
    found = pipeline.mask_secrets(spark, documents(spark, rows), tables).collect()
    assert sorted(((r.text, r.n_chars) for r in found), key=repr) == sorted(
        [("my [secret] here", 16), (None, None), ("plain", 5), ("plain", 5)], key=repr)


def test_tokens_are_added(spark, tables):
    rows = [(None, "the"), (None, None), (2, "the"), (2, "the")]
    found = pipeline.tokenize(spark, documents(spark, rows), tables).collect()
    assert sorted(len(r.token_ids) for r in found) == [0, 1, 1, 1]


def test_quality_keeps_null_and_repeated_ids(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    good = pipeline.keep_good_quality(spark, docs, mid_dir)
    row = good.where("length(text) > 500").first()
    again = docs.unionByName(spark.createDataFrame([(None, *row[1:]), tuple(row)], docs.schema))
    found = pipeline.keep_good_quality(spark, again, mid_dir)
    assert found.columns == docs.columns
    assert found.where(found.text == row.text).count() == good.where(good.text == row.text).count() + 2


def test_empty_tables_stay_empty(spark, tables):
    for _name, stage in pipeline.STAGES:
        assert stage(spark, documents(spark, []), tables).count() == 0


def test_a_whole_run(spark, small_dir):
    found = pipeline.run(spark, small_dir)
    source = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    assert found.columns == [*source.columns, "token_ids"]
    assert 0 < found.count() < source.count()
