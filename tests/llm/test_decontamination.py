"""Tests for benchmark decontamination, using synthetic questions and a brute-force search."""

import random
import re

import pytest

from hourbook.llm.decontamination import drop_contaminated, find_contamination
from hourbook.llm.queries import contaminated_documents
from hourbook.llm.templates import to_template_symbols, infer_slot_types
from hourbook.llm.words import Words
from tests.llm.corpora import (
    documents,
    create_dataframe,
    edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.metrics import measured

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = (
    "{0} walks {4} {6} to the market and {1} cycles {5} {6} to the lake. "
    "How much further does {2} travel than {3} on the way there?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", "Bob", "Bob", "Alice", 3, 12, "miles"
)
SHORT_QUESTION = "name the largest moon of saturn"
NUMERIC_TEXT = " ".join(str(n * n) for n in range(20))
NOVEL_TEMPLATE = (
    "Did {} really write the novel {} in {}, or was it ghostwritten for a fee?"
)
RACE_TEMPLATE = (
    "{} runs {} {} in {} minutes and {} runs {} {} in {} minutes. Who is faster?"
)

TEXTS = {
    "verbatim": f"{generate_text(1, 30_000)} {ORIGINAL_QUESTION}",
    "shouted": ORIGINAL_QUESTION.upper().replace(" ", "!! "),
    "reparameterized": QUESTION_TEMPLATE.format(
        "Chen", "Dana", "Dana", "Chen", "2.5", "nine", "km"
    ),
    "longer values": QUESTION_TEMPLATE.format(
        "Mary Jane",
        "Li Wei Chen",
        "Li Wei Chen",
        "Mary Jane",
        "3/4",
        "twenty-five",
        "yards",
    ),
    "longer values mixed up": QUESTION_TEMPLATE.format(
        "Mary Jane", "Li Wei", "Li Na", "Mary Ann", "two hundred", "two hundred", "km"
    ),
    "another long title": "Did Ann really write the novel Dusk in 1950? Nobody knows.",
    "roles mixed up": QUESTION_TEMPLATE.format(
        "Chen", "Dana", "Eve", "Femi", 4, 4, "km"
    ),
    "types mixed up": QUESTION_TEMPLATE.format(1, 2, 2, 1, "Chen", "Dana", "times"),
    "most of it": ORIGINAL_QUESTION[: ORIGINAL_QUESTION.index(" does")],
    "a phrase of it": "She walks 3 miles to the market and Bob cycles home.",
    "short": f"{generate_text(2, 20)} {SHORT_QUESTION} {generate_text(3, 20)}",
    "same figures": NUMERIC_TEXT,
    "other figures": " ".join(str(n + 7) for n in range(40)),
    "tiny": "yes it is",
}


@pytest.fixture(scope="module")
def found(spark):
    items = [
        (7, ORIGINAL_QUESTION),
        (7, ORIGINAL_QUESTION),
        (9, ORIGINAL_QUESTION),
        (None, SHORT_QUESTION),
        (3, NUMERIC_TEXT),
    ]
    items += [(4, None), (5, ""), (6, "yes it is")]
    items += [
        (
            8,
            NOVEL_TEMPLATE.format(
                "Jo Ellen Marsh Vale", "Long Grey Winter Harbour Lights", 1931
            ),
        )
    ]
    rows = [
        *enumerate(TEXTS.values(), 100),
        (101, TEXTS["shouted"]),
        (None, ORIGINAL_QUESTION),
    ]
    docs = documents(spark, rows + edge_case_rows())
    result = find_contamination(
        docs, with_conflicting_columns(create_dataframe(spark, items, BENCHMARK_SCHEMA))
    ).collect()
    case_names = dict(enumerate(TEXTS, 100))
    assert len({row.doc_id for row in result}) == len(result)
    return {case_names[row.doc_id]: row for row in result}


def test_flags_only_contaminated_documents(found):
    assert {name: row.item_id for name, row in found.items()} == {
        "verbatim": 7,
        "shouted": 7,
        "reparameterized": 7,
        "longer values": 7,
        "most of it": 7,
        "short": None,
        "same figures": 3,
    }


def test_match_metrics_distinguish_verbatim_from_reparameterized(found):
    num_words = len(ORIGINAL_QUESTION.split())
    assert (
        found["verbatim"][2:]
        == found["shouted"][2:]
        == (num_words, 1.0, num_words, 1.0, False)
    )
    assert found["reparameterized"][2:] == (num_words, 1.0, 0, 1.0, True)
    assert found["longer values"][2:] == (num_words, 1.0, 0, 1.0, True)
    assert found["most of it"].matched_words == len(TEXTS["most of it"].split())


def test_infers_slot_types():
    words = Words(["The tank of Émile holds 1,200.5l or $7, in ten HOURS", "m"])
    assert (
        "".join(".#NU"[slot_type] for slot_type in infer_slot_types(words))
        == "...N.#U.U#.#U."
    )


@pytest.mark.parametrize(
    "one, other, alike",
    [
        ("so Tom pays $5 now", "so Anne-Marie Roux pays two hundred euros now", True),
        ("it is 20 degrees Celsius", "it is 68°", True),
        ("ask Tom, Ann and me", "ask Tom Ann and me", False),
        ("she pays $5", "she pays 5", False),
        ("Tom met Ann", "Ann met Tom", True),
        ("", "...", True),
    ],
)
def test_each_value_maps_to_one_placeholder(one, other, alike):
    symbols = to_template_symbols(Words([one, other]))
    hashes = symbols.hashes.tolist()
    boundary = symbols.offsets[1]
    assert (hashes[:boundary] == hashes[boundary:]) == alike


def test_detects_all_consistent_substitutions(spark):
    rng = random.Random(5)
    names = ["Omar", "Zoë", "Mary Jane", "Jean-Luc Moreau", "Ana Maria Silva Costa"]
    prices = ["$4", "€12.50", "nine dollars", "1,200 yen", "two hundred fifty rupees"]
    template = (
        "{0} lends {2} to {1}, and {1} pays {3} back. How much is {0} still owed?"
    )

    def generate_question():
        return template.format(*rng.sample(names, 2), *rng.sample(prices, 2))

    contaminated_rows = [
        (n, f"{generate_text(n, 30)}. {generate_question()} {generate_text(-n, 30)}")
        for n in range(100)
    ]
    clean_rows = [
        (n, f"{generate_text(n, 30)} {rng.choice(names)} lends $4 to me")
        for n in range(100, 200)
    ]
    benchmark = create_dataframe(spark, [(1, generate_question())], BENCHMARK_SCHEMA)
    result = find_contamination(
        documents(spark, contaminated_rows + clean_rows), benchmark
    ).collect()
    assert sorted(row.doc_id for row in result) == list(range(100))
    assert {row.slot_consistency for row in result} == {1.0}
    assert {row.coverage for row in result} == {1.0}


def test_detects_questions_that_are_mostly_slots(spark):
    items = [(1, RACE_TEMPLATE.format("Alice", 5, "km", 20, "Bob", 3, "km", 15))]
    items += [(2, "Convert 5 km 300 meters to miles.")]
    race_question = RACE_TEMPLATE.format("Chen", 8, "miles", 50, "Dana", 6, "miles", 45)
    rows = [
        (1, f"{generate_text(1, 30)}. {race_question} {generate_text(2, 30)}"),
        (
            2,
            f"{generate_text(3, 30)}. Convert 7 pounds 2 ounces to grams. {generate_text(4, 30)}",
        ),
        (3, race_question.removesuffix(" Who is faster?")),
        (4, RACE_TEMPLATE.format("Chen", 8, "miles", 8, "Chen", 8, "yards", 8)),
    ]
    docs = documents(spark, rows)
    benchmark = create_dataframe(spark, items, BENCHMARK_SCHEMA)
    assert sorted(map(tuple, find_contamination(docs, benchmark).collect())) == [
        (1, 1, 18, 1.0, 0, 1.0, True),
        (2, 2, 7, 1.0, 0, 1.0, True),
        (3, 1, 15, 15 / 18, 0, 1.0, True),
    ]
    assert [row.doc_id for row in drop_contaminated(docs, benchmark).collect()] == [4]


def test_matches_every_item_sharing_a_template(spark):
    items = [
        (n, RACE_TEMPLATE.format("Alice", n, "km", 20, "Bob", 3, "km", 15))
        for n in range(30, 60)
    ]
    docs = documents(
        spark,
        [(1, RACE_TEMPLATE.format("Chen", 8, "miles", 50, "Dana", 6, "miles", 45))],
    )
    result = find_contamination(
        docs, create_dataframe(spark, items, BENCHMARK_SCHEMA)
    ).collect()
    assert sorted((row.item_id, row.coverage) for row in result) == [
        (n, 1.0) for n, _ in items
    ]


def test_number_sequence_matches_only_next_to_question_text(spark):
    def format_numbers(start):
        return ", ".join(map(str, range(start, start + 16)))

    prefix = "Find the median of these measured values:"
    items = [(1, f"{prefix} {format_numbers(10)} and 99"), (2, format_numbers(30))]
    rows = [
        (1, f"{prefix} {format_numbers(100)} and 7"),
        (2, f"see pages {format_numbers(100)} and 7"),
        (3, f"{prefix} 4 at most. {generate_text(1, 30)} {format_numbers(100)}"),
    ]
    result = find_contamination(
        documents(spark, rows), create_dataframe(spark, items, BENCHMARK_SCHEMA)
    ).collect()
    assert [row[:4] for row in result] == [(1, 1, 25, 1.0)]


def test_boilerplate_counts_toward_match_but_generates_no_candidate_pairs(spark):
    boilerplate = "answer the following question with a single word or short phrase"
    suffixes = [generate_text(f"item {n}", 20) for n in range(300)]
    benchmark = create_dataframe(
        spark,
        [(n, f"{boilerplate} {suffix}") for n, suffix in enumerate(suffixes)],
        BENCHMARK_SCHEMA,
    )
    rows = [(n, f"{generate_text(n, 5)} {boilerplate} please") for n in range(3000)]
    rows += [
        (-num_words, " ".join([boilerplate, *suffixes[7].split()[:num_words]]))
        for num_words in (1, 3)
    ]
    with measured(spark) as metrics:
        result = find_contamination(documents(spark, rows), benchmark).collect()
    assert [row[:3] for row in result] == [(-3, 7, 14)]
    assert metrics.shuffled < len(suffixes) * len(rows) / 10


@pytest.mark.parametrize(
    "rows, items", [([], [(1, ORIGINAL_QUESTION)]), ([(1, ORIGINAL_QUESTION)], [])]
)
def test_empty_input_returns_no_rows(spark, rows, items):
    assert find_contamination(
        documents(spark, rows), create_dataframe(spark, items, BENCHMARK_SCHEMA)
    ).isEmpty()


def test_contaminated_documents_match_brute_force_search(spark, medium_company):
    def read_normalized_texts(table_name, id_column):
        rows = read_table_rows(medium_company, table_name, id_column, "text")
        return [
            (n, " ".join(["", *re.findall(r"\w+", text.lower()), ""]))
            for n, text in rows
        ]

    items = read_normalized_texts("benchmark", "item_id")
    expected = {
        (doc_id, item_id)
        for doc_id, text in read_normalized_texts("documents", "doc_id")
        for item_id, item_text in items
        if item_text in text
    }
    actual = {
        row[:2] for row in contaminated_documents(spark, medium_company).collect()
    }
    assert actual == expected != set()
