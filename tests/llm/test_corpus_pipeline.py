"""Tests for the corpus pipeline stages on synthetic cases. The toxic term and the credential are fake."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from quotemill.llm.queries import resolve_tokenizer_path
from quotemill.session import create_small_dataframe
from tests.llm.texts import as_dicts, make_prose

CLEAN_DOCS = {i: make_prose(60 + i, i) for i in range(150)} | {
    150: make_prose(50_000, 150)
}
FOREIGN_DOCS = {200: make_prose(80, 1, "eau"), 201: None, 202: "", 203: "12 + 34"}
TOXIC_DOCS = {
    i: f"{make_prose(40, i)} yukoyukoyu {make_prose(40, -i)} yukoyukoyu"
    for i in range(300, 340)
}
DUPLICATE_DOCS = {
    400: CLEAN_DOCS[100],
    401: CLEAN_DOCS[100] + " karito",
    402: CLEAN_DOCS[101].upper(),
}
DOCS_WITH_SECRETS = {500: make_prose(90, 500) + ' password = "Zk3v9QmW7rT2x"'}
CONFLICTING_COLUMNS = (
    "score",
    "rejected",
    "toxicity",
    "secrets",
    "document",
    "columns",
)


def write_corpus(spark, folder, texts: dict) -> str:
    rows = [
        (
            doc_id,
            text,
            "ka" if 0 < doc_id < 200 else None,
            None,
            text and len(text) or 0,
        )
        for doc_id, text in texts.items()
    ]
    docs = create_small_dataframe(
        spark,
        rows + rows[:1],
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS}).write.parquet(
        f"{folder}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in texts if doc_id % 2]
    create_small_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.fixture
def stage_inputs(monkeypatch) -> dict:
    """Capture each stage's input DataFrame during a pipeline run."""
    captured = {}

    def spy_on_stage(name, stage):
        return name, lambda spark, docs, folder: stage(
            spark, captured.setdefault(name, docs), folder
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*entry) for entry in corpus_pipeline.STAGES],
    )
    return captured


def test_each_stage_removes_only_targeted_content(spark, tmp_path, stage_inputs):
    chunks = corpus_pipeline.run(
        spark,
        write_corpus(
            spark,
            tmp_path,
            CLEAN_DOCS | FOREIGN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | DOCS_WITH_SECRETS,
        ),
    )
    assert all(
        docs.dtypes == stage_inputs["language"].dtypes for docs in stage_inputs.values()
    )
    input_doc_ids = {
        name: sorted(row.doc_id for row in docs.collect())
        for name, docs in stage_inputs.items()
    }
    assert input_doc_ids["toxicity"] == [
        0,
        *CLEAN_DOCS,
        *TOXIC_DOCS,
        *DUPLICATE_DOCS,
        *DOCS_WITH_SECRETS,
    ]
    assert input_doc_ids["near_duplicates"] == [
        0,
        *CLEAN_DOCS,
        *DUPLICATE_DOCS,
        *DOCS_WITH_SECRETS,
    ]
    assert (
        input_doc_ids["secrets"]
        == input_doc_ids["packing"]
        == [*CLEAN_DOCS, *DOCS_WITH_SECRETS]
    )

    expected = CLEAN_DOCS | {500: make_prose(90, 500) + ' [SECRET]"'}
    for row in as_dicts(stage_inputs["packing"]):
        assert row["n_chars"] == len(expected[row["doc_id"]]) and all(
            row[name] == name for name in CONFLICTING_COLUMNS
        )
    tokens_by_doc = {doc_id: [] for doc_id in expected}
    for chunk in as_dicts(chunks.orderBy("sequence_id", "offset")):
        tokens_by_doc[chunk["doc_id"]] += np.frombuffer(chunk["ids"], "<u4").tolist()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == expected


def test_empty_corpus_passes_through_all_stages(spark, tmp_path, stage_inputs):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {})).count() == 0
    assert len(stage_inputs) == 5
