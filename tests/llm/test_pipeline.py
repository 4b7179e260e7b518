import os

import corpus_pipeline
from ledgerflow.llm.pieces import decode_ids


def test_stages_keep_clean_documents_and_columns(spark, documents, tmp_path):
    # Invented documents and question.
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept int, score int"
    clean = "river stone {0}a cloud {0}b leaf {0}c wind {0}d moss {0}e fern {0}f hill {0}g rain {0}h mail kim{0}@mail.example.org"
    item = "which of the seven lakes beyond the old mill is fed by melting snow in early summer"
    rows = [(i, clean.format(f"w{'abcdefgh'[i]}"), "en", "s", 1) for i in range(8)]
    rows += [(10, rows[3][1], "en", "s", 1), (11, None, None, None, None), (12, "123 %", "en", "s", 1),
             (13, f"so tell me {item} or not", "en", "s", 1)]
    documents([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = documents(rows, schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [c.split()[0] for c in schema.split(", ")]
    out = decode_ids(corpus_pipeline.encode(spark, docs, str(tmp_path))).collect()
    assert sorted(r.doc_id for r in out) == list(range(8))
    assert all(r.decoded.endswith("mail <email>") for r in out)


def test_runs_on_a_folder(spark, data_dir):
    out = corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001"))
    assert out.columns == ["doc_id", "lang", "source", "piece_ids"] and out.count() > 100
