"""The stages in order on a table with odd rows: columns stay, decisions take effect."""

from corpus_pipeline import STAGES, good_documents
from eventide.llm.storage import written
from tests.conftest import data_dir


def test_stages_keep_the_columns_of_documents(spark):
    folder = data_dir("odd")
    docs = start = spark.read.parquet(folder + "/documents.parquet")
    kept = [docs.count()]
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), "stage")
        assert docs.dtypes == start.dtypes, name
        kept.append(docs.count())
    assert kept == sorted(kept, reverse=True)
    assert kept[-1] > 0.7 * kept[0]
    pieces = STAGES[-1][1](spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_stages_take_an_empty_table(spark):
    folder = data_dir("odd")
    for _, stage in STAGES:
        assert stage(spark, spark.read.parquet(folder + "/documents.parquet").limit(0), folder).count() == 0


def test_quality_stage_takes_a_short_text_at_the_end_of_a_batch(spark):
    words = "ten words that differ are enough for a text here today"
    docs = spark.createDataFrame([(1, words), (2, "a")], "doc_id bigint, text string").coalesce(1)
    assert 2 not in [row.doc_id for row in good_documents(spark, docs, data_dir("odd")).collect()]
