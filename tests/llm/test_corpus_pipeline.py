"""Test that each pipeline stage removes the records it targets and no others."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from feedwarden.llm.frames import materialize_with_cleanup
from tests.llm.corpora import (
    assert_passed_through,
    collect_sorted_by_id,
    make_documents,
    generate_prose,
    add_conflicting_columns,
)

BANNER = generate_prose(900, 6)
QUESTION = generate_prose(901, 30)
CLEAN_TEXTS = [generate_prose(seed, 150, "ab"[seed % 2] * 2) for seed in range(19)] + [
    generate_prose(19, 20_000, "bb")
]
INTERNAL_COLUMNS = (
    "score lang_pred dropped_lines class_id contaminated n_words others doc".split()
)


@pytest.fixture
def folder(spark, tables):
    return tables(benchmark=make_documents(spark, [QUESTION]).toDF("item_id", "text"))


def test_each_stage_removes_only_targeted_records(spark, folder):
    removed_by_stage = {
        "language_id": [None, "", "12 34"],
        "line_dedup": [BANNER],
        "near_dedup": [
            CLEAN_TEXTS[10],
            CLEAN_TEXTS[10],
            CLEAN_TEXTS[12] + " kari",
            CLEAN_TEXTS[0],
        ],
        "decontamination": [f"{generate_prose(902, 100)} {QUESTION}"],
    }
    texts = [f"{BANNER}\n{text}" for text in CLEAN_TEXTS[:6]] + CLEAN_TEXTS[6:]
    stage_labels = [None] * len(texts) + [
        stage for stage, stage_texts in removed_by_stage.items() for _ in stage_texts
    ]
    texts += [text for stage_texts in removed_by_stage.values() for text in stage_texts]
    languages = ["aa", "bb"] * 9 + [None] * (len(texts) - 18)
    ids = [min(i, 25) for i in range(len(texts) - 1)] + [None]
    docs = add_conflicting_columns(
        make_documents(spark, texts, ids, lang=languages, source=stage_labels),
        *INTERNAL_COLUMNS,
    )
    docs = input_df = docs.withColumn("n_chars", length("text").cast("long"))

    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_with_cleanup(stage(spark, docs, folder))
        rows, stage_labels = collect_sorted_by_id(docs), [
            label for label in stage_labels if label != name
        ]
        assert docs.dtypes == input_df.dtypes
        assert sorted(str(row["source"]) for row in rows) == sorted(
            map(str, stage_labels)
        ), name
    assert [(row["text"], row["n_chars"]) for row in rows] == [
        (text, len(text)) for text in CLEAN_TEXTS
    ]
    assert_passed_through(rows, *INTERNAL_COLUMNS)
    pieces = collect_sorted_by_id(corpus_pipeline.pack(spark, docs, folder))
    assert {piece["doc_id"] for piece in pieces} == set(range(20))


def test_empty_corpus_produces_empty_output(spark, folder, tables):
    tables(documents=make_documents(spark, [], lang=[]))
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_failed_run_resumes_after_last_completed_stage(
    spark, tables, monkeypatch, capsys
):
    input_dir = tables(documents=make_documents(spark, CLEAN_TEXTS[:6]))
    calls = []

    def make_stage(name: str, condition: str) -> tuple:
        return name, lambda _, docs, __: calls.append(name) or materialize_with_cleanup(
            docs
        ).where(condition)

    def run_pipeline(*stages: tuple) -> None:
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        corpus_pipeline.main(["--input", input_dir, "--output", f"{input_dir}/run [1]"])

    with pytest.raises(Exception, match="outage"):
        run_pipeline(
            make_stage("first", "doc_id > 1"),
            make_stage("second", "doc_id < 5 OR raise_error('outage')"),
        )
    run_pipeline(make_stage("first", "doc_id > 1"), make_stage("second", "doc_id < 5"))
    assert calls == ["first", "second", "second"]
    assert capsys.readouterr().out.splitlines()[-2:] == ["first: 4", "second: 3"]
