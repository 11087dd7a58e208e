"""Per-stage and end-to-end tests for the corpus pipeline. All texts are synthetic."""

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    create_dataframe,
    reference_token_ids,
    generate_text,
)

TOXIC_PHRASE = "wretched zxqwibble"
ITEM = generate_text("item", 30)
PASSAGE = generate_text("passage", 60)
LONG_TEXT = generate_text("long", 20_000)

ROWS = [
    (1, generate_text(1, 80)),
    (1, generate_text(1, 80)),
    (2, f"{generate_text(2, 40)} {TOXIC_PHRASE}"),
    (3, LONG_TEXT),
    (4, LONG_TEXT + " ba"),
    (5, f"{generate_text(5, 40)}!{PASSAGE}"),
    (6, f"{generate_text(6, 40)}?{PASSAGE}"),
    (7, f"{generate_text(7, 40)} {ITEM}"),
    (8, None),
    (9, ""),
    (None, generate_text(10, 40)),
]

EXPECTED_IDS_BY_STAGE = {
    "toxicity": [1, 1, 3, 4, 5, 6, 7, 8, 9],
    "simhash_near_dedup": [1, 2, 3, 5, 6, 7, 8],
    "suffix_array_dedup": [1, 2, 3, 4, 5, 6, 7, 8, 9],
    "decontamination": [1, 1, 2, 3, 4, 5, 6, 8, 9],
}
TRAINING_EXAMPLES = [
    (n, f"{generate_text(n, 30)} {TOXIC_PHRASE * (n % 4 == 0)}")
    for n in range(100, 200)
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": (ROWS + TRAINING_EXAMPLES, "doc_id long, text string"),
        "labels": (
            [(n, int(TOXIC_PHRASE in text)) for n, text in TRAINING_EXAMPLES],
            "doc_id long, toxic int",
        ),
        "benchmark": ([(1, ITEM)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        create_dataframe(spark, rows, schema).write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_drops_expected_rows_and_preserves_columns(spark, folder, name, stage):
    docs_df = documents(spark, ROWS)
    result_df = stage(spark, docs_df, folder)
    assert result_df.dtypes == docs_df.dtypes
    rows = result_df.collect()
    assert sorted(row.doc_id for row in rows) == EXPECTED_IDS_BY_STAGE[name]
    assert all(list(row[2:]) == CONFLICTING_COLUMN_NAMES for row in rows)
    rewritten_texts = (
        {4: " ba", 6: f"{generate_text(6, 40)}?"}
        if name == "suffix_array_dedup"
        else {}
    )
    assert all(row.text == (dict(ROWS) | rewritten_texts)[row.doc_id] for row in rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, folder, name, stage):
    assert stage(spark, documents(spark, []), folder).collect() == []


def test_packed_token_ids_reflect_all_stages(spark, folder):
    expected_texts = {n: dict(ROWS)[n] for n in (1, 3, 5, 8)} | {
        6: f"{generate_text(6, 40)}?"
    }
    expected_texts |= {
        n: text for n, text in TRAINING_EXAMPLES if TOXIC_PHRASE not in text
    }
    token_ids_by_doc = {}
    for piece in sorted(corpus_pipeline.run(spark, folder).collect()):
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.token_ids, "<u4").tolist()
        )
    assert token_ids_by_doc == {
        n: [*reference_token_ids(text), 1] for n, text in expected_texts.items()
    }
