"""The stages of the document pipeline, on texts made up for the test and with columns named like those of operators."""

import corpus_pipeline

CLEAN = "the river runs past the old mill and its wheel turns slowly in the morning light while birds sing number {}"
PASSAGE = " ".join(f"shared{i}" for i in range(60))
COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, score string, predicted string, n_words string, "
           "n_removed string, kept_text string, spans string, redacted string, component_id string, fingerprint string")


def _documents(table, texts):
    own = ("own",) * 9
    return table([(i, t, "en", "web", None if t is None else len(t), *own) for i, t in texts.items()], COLUMNS)


def _kept(docs, before):
    assert docs.columns == before.columns
    rows = docs.collect()
    assert all(set(row[5:]) == {"own"} for row in rows)
    assert all(row.n_chars == (None if row.text is None else len(row.text)) for row in rows)
    return {row.doc_id: row.text for row in rows}


def test_toxic_documents_go(spark, table, tmp_path):
    texts = {i: f"you are a vile worthless idiot {i}" if i % 4 == 0 else CLEAN.format(i) for i in range(200)}
    table([(i, 1, int(i % 4 == 0)) for i in texts], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = _documents(table, {**texts, 900: None, 901: ""})
    kept = _kept(corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)), docs)
    assert set(kept) >= {i for i in texts if i % 4} and not {i for i in kept if i < 200 and i % 4 == 0}


def test_copies_passages_and_personal_data(spark, table):
    docs = _documents(table, {1: f"one two three {PASSAGE} end", 2: f"{PASSAGE} then something else", 3: PASSAGE, 4: None,
                              5: "write to a.b@example.org today", 6: "write to a.b@example.org today"})
    single = _kept(corpus_pipeline.drop_near_duplicates(spark, docs, ""), docs)
    assert 5 in single and 6 not in single
    cut = _kept(corpus_pipeline.drop_repeated_passages(spark, docs, ""), docs)
    assert cut[1].endswith("end") and cut[2].strip() == "then something else" and 3 not in cut and cut[4] is None
    clean = _kept(corpus_pipeline.redact_personal_data(spark, docs, ""), docs)
    assert clean[5] == "write to [email] today" and clean[1] == f"one two three {PASSAGE} end" and clean[4] is None
