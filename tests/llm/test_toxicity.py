"""Test the CRF against exhaustive enumeration and toxicity scoring against held-out labels."""

from itertools import product

import numpy as np
import pytest

from hourbook.llm.crf import Chains, ForwardBackward, Tagger
from hourbook.llm.queries import toxicity_scores
from hourbook.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.llm.corpora import (
    documents,
    create_dataframe,
    normalize_rows,
    edge_case_rows,
    generate_text,
    read_table_rows,
)

# An insult made up for these tests.
TOXIC_PHRASE = "wretched zxqwibble"
LABELS_SCHEMA = "doc_id long, toxic int"


def labelled_rows():
    """Return training rows in which every fourth text has the toxic phrase after its first 30 words."""
    return [
        (
            n,
            f"{generate_text(n, 30)} {TOXIC_PHRASE * (n % 4 == 0)} {generate_text(f'end {n}', 30)}",
        )
        for n in range(100, 260)
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 4 == 0)) for n, _ in labelled_rows()]
    labels += [
        labels[0],
        (100, 0),
        (None, 1),
        (1, 0),
        (2, 0),
        (4, None),
        (5, 7),
        (999, 1),
    ]
    docs_df = documents(spark, labelled_rows() + edge_case_rows())
    return fit_toxicity(docs_df, create_dataframe(spark, labels, LABELS_SCHEMA))


@pytest.mark.parametrize("offsets", [[0, 9], [0, 0, 1, 4, 4, 9], [0, 1]])
def test_marginals_match_enumeration(offsets):
    potentials = np.random.default_rng(3).normal(0, 2, offsets[-1])
    coupling = 1.7
    tag_sequences = np.array(list(product([0, 1], repeat=offsets[-1])))
    pairs = tag_sequences[:, :-1] * tag_sequences[:, 1:]
    same_chain_mask = ~np.isin(np.arange(1, offsets[-1]), offsets)
    weights = np.exp(tag_sequences @ potentials + coupling * pairs @ same_chain_mask)
    chain = ForwardBackward(potentials, coupling, np.array(offsets))
    assert chain.log_partition() == pytest.approx(np.log(weights.sum()))
    assert chain.marginals() == pytest.approx(weights @ tag_sequences / weights.sum())
    assert chain.pair_marginals() == pytest.approx(weights @ pairs / weights.sum())


def test_long_chains_with_extreme_potentials_do_not_overflow():
    potentials = np.repeat([900.0, -900.0], 50_000)
    marginals = ForwardBackward(potentials, 9.0, np.array([0, 100_000])).marginals()
    assert np.allclose(marginals, potentials > 0)


def test_tagger_disambiguates_word_from_context():
    chains = Chains.of_texts(["a rotten zxq went by", "a rotten apple went by"] * 40)
    tags = np.array([0, 1, 1, 0, 0, 0, 0, 0, 0, 0] * 40, bool)
    assert ((Tagger.fit(chains, tags).marginals(chains) > 0.5) == tags).all()


def test_all_edge_cases_are_scored_as_non_toxic(spark, model):
    actual = score_toxicity(documents(spark, edge_case_rows()), model).collect()
    assert sorted(row.doc_id for row in actual) == [
        doc_id for doc_id, _ in normalize_rows(edge_case_rows())
    ]
    assert all(0 <= row.score < 0.5 and row.spans == [] for row in actual)


def test_detects_toxic_span_at_end_of_long_text(spark, model):
    text = f"😀 {generate_text('calm', 30_000)} {TOXIC_PHRASE.upper()}!"
    (row,) = score_toxicity(documents(spark, [(1, text)]), model).collect()
    assert row.score > 0.5
    assert [text[span.start : span.end] for span in row.spans] == [TOXIC_PHRASE.upper()]


def test_saved_model_scores_identically_and_cannot_be_overwritten(spark, model, output):
    model.save(spark, output)
    docs_df = documents(spark, labelled_rows()[:8])
    loaded_model = ToxicityModel.load(spark, output)
    assert (
        score_toxicity(docs_df, loaded_model).collect()
        == score_toxicity(docs_df, model).collect()
    )
    with pytest.raises(FileExistsError):
        model.save(spark, output)


def test_labelled_spans_determine_predicted_spans(spark):
    def find_spans(text):
        start = text.find("wretched")
        return None if start < 0 else [{"start": start, "end": start + 3}, None]

    labels = [
        (n, int(TOXIC_PHRASE in text), find_spans(text)) for n, text in labelled_rows()
    ]
    labels = create_dataframe(
        spark, labels, f"{LABELS_SCHEMA}, marks array<struct<start: long, end: long>>"
    )
    fitted_model = fit_toxicity(
        documents(spark, labelled_rows()), labels, spans_column="marks"
    )
    (row,) = score_toxicity(
        documents(spark, [(1, f"ba {TOXIC_PHRASE}")]), fitted_model
    ).collect()
    assert [(span.start, span.end) for span in row.spans] == [(3, 11)]


def test_fit_and_score_handle_empty_input(spark):
    fitted_model = fit_toxicity(
        documents(spark, []), create_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert score_toxicity(documents(spark, []), fitted_model).collect() == []
    assert (
        score_toxicity(documents(spark, [(1, TOXIC_PHRASE)]), fitted_model)
        .first()
        .score
        == 0
    )
    assert (
        score_toxicity(documents(spark, [(1, None)]), fitted_model).first().score == 0
    )


def test_held_out_precision_and_recall_meet_threshold(spark, large_company):
    labels = dict(read_table_rows(large_company, "labels", "doc_id", "toxic"))
    rows = toxicity_scores(spark, large_company).filter("held_out").collect()
    y_true, y_pred = np.array(
        [(labels[r.doc_id], r.predicted) for r in rows if r.doc_id in labels]
    ).T
    assert (y_true & y_pred).sum() >= 0.9 * max(y_true.sum(), y_pred.sum())


def test_held_out_labels_do_not_leak_into_training(spark, small_company, output):
    spark.read.parquet(f"{small_company}/documents.parquet").write.parquet(
        f"{output}/documents.parquet"
    )
    spark.read.parquet(f"{small_company}/labels.parquet").selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    ).write.parquet(f"{output}/labels.parquet")
    baseline_rows, flipped_rows = (
        sorted(toxicity_scores(spark, path).collect())
        for path in (small_company, output)
    )
    assert [row.score for row in baseline_rows] == pytest.approx(
        [row.score for row in flipped_rows], abs=1e-7
    )
