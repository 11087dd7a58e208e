"""Test incremental token counts against fully re-encoding the edited texts."""

import random

import pytest

from hourbook.llm.token_trees import apply_edits, build_count_trees
from tests.llm.corpora import (
    documents,
    create_dataframe,
    normalize_rows,
    edge_case_rows,
    reference_token_ids,
    generate_text,
    tokenizer_path,
    with_conflicting_columns,
)

EDITS_SCHEMA = "doc_id long, edit_no int, start long, length long, replacement string"
REPLACEMENTS = [
    "",
    " ",
    "\n\n",
    "x",
    "'s",
    " ",
    "😀 ",
    "<|endoftext|>",
    generate_text("long", 90),
]


def random_edits(seed, rows):
    rng = random.Random(seed)
    return [
        (
            doc_id,
            edit_no,
            rng.randint(0, len(text)),
            rng.choice([0, 0, 1, 2, 9, 400]),
            rng.choice(REPLACEMENTS),
        )
        for doc_id, text in dict(rows).items()
        for edit_no in range(rng.randint(0, 8))
    ]


def edited(rows, edits):
    for doc_id, text in rows:
        for _, _, start, length, replacement in (
            edit for edit in edits if edit[0] == doc_id
        ):
            text = text[:start] + replacement + text[start + length :]
        yield doc_id, text


def assert_counts(actual, expected):
    assert sorted((row.doc_id, row.text) for row in actual) == sorted(expected)
    for row in actual:
        assert row.n_tokens == row.token_sums[1] == len(reference_token_ids(row.text))
        assert row.char_sums[1] == len(row.text)
        for sums in (row.char_sums, row.token_sums):
            assert all(
                sums[n] == sums[2 * n] + sums[2 * n + 1]
                for n in range(1, len(sums) // 2)
            )


def test_counts_stay_exact_across_two_edit_batches(spark):
    input_rows = edge_case_rows() + [
        (n, generate_text(n, n % 90)) for n in range(100, 400)
    ]
    trees_df = build_count_trees(documents(spark, input_rows))
    rows = normalize_rows(input_rows)
    assert_counts(trees_df.collect(), rows)
    for seed in (1, 2):
        edits = random_edits(seed, rows)
        trees_df = apply_edits(
            trees_df,
            with_conflicting_columns(create_dataframe(spark, edits, EDITS_SCHEMA)),
        )
        rows = list(edited(rows, edits))
        assert_counts(trees_df.collect(), rows)


def test_edit_at_any_position_merges_or_splits_words_correctly(spark):
    text = generate_text("boundaries", 40)
    changes = [
        (start, *c)
        for start in range(len(text) + 1)
        for c in [(1, ""), (0, " "), (0, "e")]
    ]
    edits = [(doc_id, 0, *change) for doc_id, change in enumerate(changes)]
    rows = [(doc_id, text) for doc_id in range(len(edits))]
    result_df = apply_edits(
        build_count_trees(documents(spark, rows)),
        create_dataframe(spark, edits, EDITS_SCHEMA),
    )
    assert_counts(result_df.collect(), list(edited(rows, edits)))


def test_reencodes_only_the_edited_region(spark):
    rows = [(1, generate_text(1, 20_000)), (2, generate_text(2, 50))]
    edits_df = create_dataframe(spark, [(1, 0, 70_000, 5, "new words")], EDITS_SCHEMA)
    edited_row, unedited_row = sorted(
        apply_edits(build_count_trees(documents(spark, rows)), edits_df).collect()
    )
    assert 0 < edited_row.chars_encoded < 400 and unedited_row.chars_encoded == 0
    assert edited_row.tokens_before == len(reference_token_ids(rows[0][1]))


def test_skewed_edits_are_all_applied_in_order(spark):
    rows = [(n, generate_text(n, 200)) for n in range(1, 12)]
    edits = [(1, n, n * 7 % 900, n % 3, f" {n}") for n in range(250)] + random_edits(
        3, rows[1:]
    )
    trees_df = build_count_trees(documents(spark, rows))
    edits_df = create_dataframe(spark, edits[::-1] * 2, EDITS_SCHEMA)
    actual = apply_edits(trees_df, edits_df, edits_per_pass=100).collect()
    assert_counts(actual, list(edited(rows, edits)))
    assert [row.tokens_before for row in sorted(actual)] == [
        len(reference_token_ids(text)) for _, text in rows
    ]


def test_handles_edge_case_edits(spark):
    edits = [
        (1, 0, None, 2, "x"),
        (2, 0, 1, None, "x"),
        (3, 0, 1, 2, None),
        (4, 0, -2, 3, "x"),
        (5, 0, 99, 99, "x"),
        *[(6, 0, 0, 0, "x")] * 2,
        (7, 0, 0, 0, "y"),
        (7, 0, 0, 0, "x"),
        (8, None, 0, 99, ""),
        (None, 0, 0, 1, "x"),
        (99, 0, 0, 1, "x"),
    ]
    trees_df = build_count_trees(documents(spark, [(n, "abcd") for n in range(1, 9)]))
    expected_texts = ["abcd", "axbcd", "ad", "xbcd", "abcdx", "xabcd", "yxabcd", ""]
    assert_counts(
        apply_edits(trees_df, create_dataframe(spark, edits, EDITS_SCHEMA)).collect(),
        [*enumerate(expected_texts, 1)],
    )


def test_empty_input_returns_no_rows(spark):
    trees_df = build_count_trees(documents(spark, []))
    assert (
        apply_edits(trees_df, create_dataframe(spark, [], EDITS_SCHEMA)).collect() == []
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        build_count_trees(
            documents(spark, []), tokenizer=tokenizer_path("word_bpe_49k.json")
        )
