"""The whole pipeline on the small tables and on planted cases."""

import corpus_pipeline
from tests.llm.test_similar import _edited, _prose

# A credential made up for the test.
TOKEN = 'token = "' + "0f" * 20 + '"'


def test_stages_keep_columns_and_clean_documents(spark, documents):
    clean = [_prose(i, 90) for i in range(20)]
    passage = _prose(99, 70)
    texts = [*clean, _edited(clean[0], 1, 1), clean[1], "too short", None, _prose(50, 80) + ". " + passage,
             _prose(51, 80) + ". " + passage, _prose(52, 60) + f" {TOKEN} " + _prose(53, 60)]
    docs = documents(texts)
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
        assert docs.columns == documents([]).columns
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept["quality rules"]) == set(range(27)) - {22, 23}
    assert set(kept["similar documents"]) == set(range(27)) - {20, 21, 22, 23}
    assert len(kept["repeated passages"][25]) < len(texts[25]) - 0.6 * len(passage)
    final = kept["secrets"]
    assert all(final[i] == text for i, text in enumerate(clean)) and final[24] == texts[24]
    assert TOKEN not in final[26] and "[secret]" in final[26]


def test_run_packs_the_documents_table(spark, sf001):
    pieces = corpus_pipeline.run(spark, sf001)
    by_document = pieces.groupBy("doc_id", "doc_tokens").sum("length").collect()
    assert by_document and all(r.doc_tokens == r["sum(length)"] for r in by_document)
    assert len(corpus_pipeline.STAGES) == 5
