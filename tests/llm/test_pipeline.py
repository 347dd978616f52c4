"""Every stage of the corpus pipeline on odd rows, and what each one keeps."""

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, odd, tmp_path_factory):
    """Tables as the pipeline reads them; ids 1 to 5 have labels."""
    path = str(tmp_path_factory.mktemp("tables"))
    odd.write.parquet(f"{path}/documents.parquet")
    labels = [(1, 1, 0), (2, None, 0), (3, 1, None), (4, 1, 0), (5, 1, 0), (None, 0, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA)


def kept(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows_and_empty_tables(spark, odd, empty, folder, name, stage):
    found = stage(spark, odd, folder)
    assert found.count() > 0
    assert stage(spark, empty, folder).count() == 0
    if name != "packing":
        assert found.columns == corpus_pipeline.COLUMNS


def test_an_id_with_several_texts_loses_only_copies(spark, folder):
    rows = [(1, "a"), (2, "a"), (2, "b"), (2, "b"), (3, "c"), (4, None), (5, ""), (None, "c"), (None, "z"), (None, "z")]
    found = corpus_pipeline.drop_copies(spark, documents(spark, rows), folder)
    assert kept(found) == sorted([(1, "a"), (2, "b"), (3, "c"), (4, None), (None, "z")], key=str)


def test_one_of_each_group_of_near_copies_stays(spark, folder):
    words = [f"w{i}" for i in range(60)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:-1] + ["x"])), (3, "something else altogether"), (None, None)]
    found = corpus_pipeline.drop_near_copies(spark, documents(spark, rows), folder)
    assert {r.doc_id for r in found.collect()} == {1, 3, None}


def test_a_near_copy_takes_no_other_text_of_its_id_along(spark, folder):
    words = [f"w{i}" for i in range(60)]
    copy, other = " ".join(words[:-1] + ["x"]), "a text of its own under the same id"
    rows = [(1, " ".join(words)), (2, copy), (2, other), (3, "something else altogether")]
    found = corpus_pipeline.drop_near_copies(spark, documents(spark, rows), folder)
    assert kept(found) == sorted([rows[0], rows[2], rows[3]], key=str)


def test_masked_texts_have_new_lengths(spark, folder):
    # A password made up for the test.
    rows = [(1, "password = hunter2hunter2 and more"), (2, "nothing here"), (3, None)]
    found = corpus_pipeline.mask_secrets(spark, documents(spark, rows), folder)
    assert kept(found) == [(1, "password = [secret] and more"), (2, "nothing here"), (3, None)]
    assert found.where(F.length("text") != F.col("n_chars")).count() == 0


def test_all_stages_together_pack_what_is_left(spark, folder):
    found = corpus_pipeline.run(spark, folder).collect()
    assert {1, 5, 8} <= {r.doc_id for r in found} and 6 not in {r.doc_id for r in found}
