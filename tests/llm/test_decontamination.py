import pytest

from presslake.llm import queries
from presslake.llm.decontamination import MatchingConfig, mark_contaminated
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    generate_text,
    read_sample_rows,
    table,
    with_clashing_columns,
)
from tests.support import collect_rows, collect_sorted_values

# These benchmark questions are synthetic test data.
RACE_QUESTION_TEMPLATE = "{} runs {} {} every morning and {} walks {} {} less than that. How far does {} walk when {} stays at home?"
SHOP_PASSAGE = "The old shop on the corner sells seven kinds of bread but never opens its door before the church bell rings."
SHORT_QUESTION_TEMPLATE = "What is the sum of the digits of {} squared?"
BENCHMARK = [
    (
        1,
        RACE_QUESTION_TEMPLATE.format(
            "Alice", 12, "miles", "Bob", 3, "miles", "Bob", "Alice"
        ),
    ),
    (3, SHOP_PASSAGE),
    (2, SHOP_PASSAGE),
    (2, SHOP_PASSAGE),
    (4, SHORT_QUESTION_TEMPLATE.format(17)),
    (5, "Yes or no?"),
    (6, None),
    (None, generate_text("unnumbered", 20)),
]


@pytest.fixture
def benchmark(spark):
    return table(spark, BENCHMARK, "item_id long, text string")


@pytest.mark.parametrize("filter_bits", [64, 1 << 20])
def test_flags_exact_matches_and_variants_but_not_near_misses(
    spark, benchmark, filter_bits
):
    cases = {
        f"Intro. {BENCHMARK[0][1]} Outro.": (1, 0),
        BENCHMARK[0][1].upper().replace(" ", " | "): (1, 0),
        RACE_QUESTION_TEMPLATE.format(
            "Mary Ann", "7.5", "km", "Kofi", "two", "km", "Kofi", "Mary Ann"
        ): (1, 5),
        RACE_QUESTION_TEMPLATE.format(
            "Ann", 7, "km", "Kofi", 2, "hours", "Lee", "Omar"
        ): None,
        RACE_QUESTION_TEMPLATE.format(
            "Ann", 7, "km", "Kofi", 2, "km", "Ann", "Kofi"
        ): None,
        RACE_QUESTION_TEMPLATE.format(
            "everyone", "many", "laps", "nobody", "few", "steps", "nobody", "everyone"
        ): None,
        f"{generate_text(1, 200_000)} {SHORT_QUESTION_TEMPLATE.format('1,024')}": (
            4,
            1,
        ),
        " ".join(SHOP_PASSAGE.split()[2:15]): (2, 0),
        " ".join(SHOP_PASSAGE.split()[2:14]): None,
        "Yes or no?": None,
    }
    marked_rows = collect_rows(
        mark_contaminated(
            table(spark, enumerate(cases)),
            benchmark,
            MatchingConfig(filter_bits=filter_bits),
        )
    )
    actual = {
        row["doc_id"]: (
            (row["item_id"], row["n_substitutions"]) if row["contaminated"] else None
        )
        for row in marked_rows
    }
    assert actual == dict(enumerate(cases.values()))


def test_matches_variants_with_spelled_out_numbers_and_changed_pronouns(spark):
    # This question is synthetic test data.
    format_question = "{} lends {} to {} oldest friend and {} keeps the other {} in the bank. How much has {} left?".format
    cases = {
        format_question("Omar", "$2 million", "his", "he", "$40", "Omar"): True,
        format_question(
            "Omar", "twenty-five", "his", "he", "three hundred", "Omar"
        ): True,
        format_question(
            "Omar", "twenty-five", "his", "he", "twenty-five", "Lee"
        ): False,
        format_question("Omar", "twenty-odd", "our", "we", "one-sided", "Omar"): False,
    }
    benchmark_df = table(
        spark,
        [(1, format_question("Alice", "$12", "her", "she", "$30", "Alice"))],
        "item_id long, text string",
    )
    marked_df = mark_contaminated(table(spark, enumerate(cases)), benchmark_df)
    assert collect_sorted_values(marked_df, "doc_id", "contaminated") == list(
        enumerate(cases.values())
    )


def test_edge_case_rows_are_marked_independently_of_doc_id(
    spark, benchmark, either_join
):
    contaminated_rows = [
        (1, SHOP_PASSAGE),
        (1, SHOP_PASSAGE),
        (None, SHOP_PASSAGE),
        (9, BENCHMARK[-1][1]),
    ]
    rows = [
        *contaminated_rows,
        *((doc_id, text) for doc_id in (1, None) for text in EDGE_CASE_TEXTS),
    ]
    result_df = mark_contaminated(with_clashing_columns(table(spark, rows)), benchmark)
    marked_rows = collect_rows(result_df)
    assert len(marked_rows) == len(rows)
    assert all(
        row["contaminated"] == ((row["doc_id"], row["text"]) in contaminated_rows)
        for row in marked_rows
    )
    assert {
        (row["n_items"], row["matched_tokens"])
        for row in marked_rows
        if row["text"] == SHOP_PASSAGE
    } == {(2, 21)}
    assert_columns_preserved(result_df, marked_rows)


def test_empty_benchmark_flags_no_documents(spark, benchmark):
    assert collect_sorted_values(
        mark_contaminated(table(spark, [(1, SHOP_PASSAGE)]), benchmark.limit(0)),
        "contaminated",
    ) == [False]


def test_flags_sample_documents_containing_benchmark_ngrams(spark, sample_dir):
    def extract_ngrams(text: str) -> set:
        tokens = [
            token for word in text.lower().split() if (token := word.strip("#*$%&|.,"))
        ]
        return set(zip(*(tokens[start:] for start in range(13))))

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(item["text"])
            for item in read_sample_rows(sample_dir, "benchmark")
        )
    )
    expected = [
        doc["doc_id"]
        for doc in read_sample_rows(sample_dir, "documents")
        if extract_ngrams(doc["text"]) & benchmark_ngrams
    ]
    contaminated_df = queries.benchmark_leaks(spark, sample_dir).filter("contaminated")
    assert expected and collect_sorted_values(contaminated_df, "doc_id") == expected
