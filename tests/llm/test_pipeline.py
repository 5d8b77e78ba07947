"""The corpus pipeline from documents to tokens over a small folder of tables."""

import corpus_pipeline
from tests.llm.texts import documents
from tidemark.session import read_table


def test_stages_keep_the_columns_and_end_in_restorable_tokens(spark, small):
    docs = read_table(spark, small, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, small).columns == docs.columns
    tokens = corpus_pipeline.run(spark, small)
    assert tokens.count() > 50 and tokens.where("not restored or n_tokens * 4 <> length(ids)").count() == 0


def test_one_copy_of_a_text_in_many_copies_stays(spark, small):
    text = "The first line of a text\n\nand its last line"
    docs = documents(spark, [None, " ", "alone", *[text] * 12, text + "\nwith an end of its own"])
    for stage in (corpus_pipeline.drop_common_lines, corpus_pipeline.drop_near_duplicates):
        docs = stage(spark, docs, small)
        assert sorted((r.doc_id, r.text) for r in docs.collect()) == [
            (0, None), (3, " "), (6, "alone"), (9, text), (45, "\nwith an end of its own")]
