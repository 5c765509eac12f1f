import random

import sentencepiece

import corpus_pipeline
from clinicflow.llm.tables import tokenizer_file


def test_pipeline_keeps_clean_documents_and_encodes_them(spark, corpus):
    rng = random.Random(4)
    texts = {i: " ".join(rng.choices(["casa", "perro", "lunes", "agua", "tres", "cinco", "mesa"], k=60))
             for i in range(40)}
    rows = [(i, t, "es", "one", len(t)) for i, t in texts.items()]
    rows += [(100 + i, t, None, "one", None) for i, t in texts.items()]  # copies
    rows += [(200, "漢字" * 50, None, "one", 100), (201, None, None, None, None), (202, "--", "es", "one", 2)]
    corpus("doc_id long, quality int, toxic int", "labels", [(1, 1, 0)])
    out = corpus_pipeline.run(spark, corpus(rows=rows)).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    assert {r.doc_id for r in out} == set(texts)
    assert all(r.ids == library.encode(texts[r.doc_id]) and r.n_tokens == len(r.ids) for r in out)
