from random import Random

from pyspark.sql.functions import col

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_ROWS, with_conflicting_columns
from tests.support import get_physical_plan
from tieout.llm.queries import read_documents
from tieout.sources.scratch import materialize
from tieout.sources.tables import create_small_df


def test_each_stage_produces_expected_output(spark, small_data):
    source_docs = read_documents(spark, small_data)
    clean_docs = source_docs.filter(
        "n_chars BETWEEN 9000 AND 12000 AND NOT text RLIKE '[|!$=]'"
    )
    text_a, text_b, text_c = (
        row.text for row in clean_docs.orderBy("doc_id").limit(3).collect()
    )
    # The corrupted text and the credential are synthetic.
    credential = Random(0).randbytes(20).hex()
    texts = {
        1: text_a,
        2: text_a,
        3: text_b,
        4: f"{text_b} more",
        5: text_c.replace(" ", "$$$ "),
    }
    texts[6] = f'{text_c} token = "{credential}"'
    rows = [(n, text, "en", "web", len(text)) for n, text in texts.items()]
    rows += [(*row, None, None, None) for row in EDGE_CASE_ROWS]
    docs = with_conflicting_columns(
        create_small_df(spark, rows, source_docs.schema.toDDL())
    )

    is_test_doc = col("doc_id").between(1, 6)
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_output = stage(spark, docs, small_data)
        assert stage_output.dtypes == docs.dtypes
        assert (
            get_physical_plan(stage_output).count("regexp_extract_all(coalesce(text")
            <= 1
        )
        docs = materialize(stage_output)
        ids_by_stage.append(
            sorted(row.doc_id for row in docs.filter(is_test_doc).collect())
        )
    assert ids_by_stage == [[1, 2, 3, 4, 6], [2, 3, 4, 6], [2, 3, 6], [2, 3, 6]]
    redacted = docs.filter("doc_id = 6").first()
    assert redacted.text == f'{text_c} token = "[SECRET]"' and redacted.n_chars == len(
        redacted.text
    )

    chunks = corpus_pipeline.pack_sequences(spark, docs, small_data)
    assert chunks.filter("piece = 0").count() == docs.count()


def test_empty_input_tables_produce_no_chunks(spark, tiny_data, folder):
    for table in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{tiny_data}/{table}").limit(0).write.parquet(
            (folder / table).path
        )
    assert corpus_pipeline.run(spark, folder.path).isEmpty()
