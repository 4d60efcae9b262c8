import pytest

import corpus_pipeline
from tallyhouse.storage import materialize
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    plain_ids,
    generate_text,
    with_clashing_columns,
)

# This is a fake token, used only for testing.
LEAKED_SECRET = 'token = "' + "3f9a" * 10 + '"'
LANGUAGES = ["aa", "aa", "bb"] * 40
CLEAN_DOCS = [
    (n, generate_text(n, 80, lang), lang, "abbb"[n % 4])
    for n, lang in enumerate(LANGUAGES)
]
DOCS_WITH_SECRETS = [
    (200 + n, f"{generate_text(200 + n)} {LEAKED_SECRET}", "aa", "a") for n in range(10)
]
REJECTED_DOCS = [
    (300, CLEAN_DOCS[0][1], "aa", "b"),
    (301, None, "aa", "b"),
    (302, "1 2 3", None, None),
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    docs, stage_outputs = (
        documents(spark, CLEAN_DOCS + DOCS_WITH_SECRETS + REJECTED_DOCS),
        [],
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs, str(tmp_path)), name)
        assert result_df.dtypes == docs.dtypes
        docs = result_df
        stage_outputs.append({row.doc_id: row.text for row in docs.collect()})

    identified, deduplicated, redacted, mixed = stage_outputs
    assert set(identified) - set(deduplicated) == {300}
    assert deduplicated == {row[0]: row[1] for row in CLEAN_DOCS + DOCS_WITH_SECRETS}
    assert redacted == {
        n: t.replace(LEAKED_SECRET, 'token = "[SECRET]"')
        for n, t in deduplicated.items()
    }
    assert mixed.items() < redacted.items() and 40 < len(mixed) < 90

    packed = {}
    for window in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()):
        for piece in window.pieces:
            token_ids = window.input_ids[piece.offset : piece.offset + piece.length]
            packed.setdefault(piece.doc_id, []).extend(token_ids)
    assert packed == {doc_id: [*plain_ids(text), 0] for doc_id, text in mixed.items()}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, name, stage):
    rows = [(n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS, 400)]
    rows += [
        *CLEAN_DOCS[:9],
        *CLEAN_DOCS[:9],
        (None, generate_text(1)),
        (500, generate_text(2, 50_000)),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    result_df = materialize(stage(spark, docs, ""), name)
    assert result_df.count() and (name == "packing" or result_df.dtypes == docs.dtypes)
    assert stage(spark, materialize(docs.limit(0), "nothing"), "").collect() == []


def test_language_identification_passes_through_unlabelled_corpus(spark):
    docs = documents(spark, [(doc_id, text, None) for doc_id, text, *_ in CLEAN_DOCS])
    assert (
        corpus_pipeline.identify_language(spark, docs, "").collect() == docs.collect()
    )
