import random
import re

import pytest

from schemewatch.llm import queries
from schemewatch.llm.decontamination import (
    drop_contaminated,
    get_item_classes,
    with_leaks,
)
from schemewatch.operators.frames import constant_frame
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    generate_text,
    table,
    add_conflicting_columns,
    generate_words,
)
from tests.support import collect_rows, count_rows_shuffled

# A synthetic word problem written for these tests.
QUESTION_TEMPLATE = (
    "{0} has {5} baskets of ripe plums and {1} has {6} baskets. If {2} sells {8} plums to {3} for {7} a basket, "
    "how much money will {4} need to pay for all of the fruit?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", "Mary", "Tom", "Mary", "Mary", 5, 3, "$2", "his"
)
SHORT_QUESTION = "Which gas do plants take in through their leaves?"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, generate_text(50, 6)),
    (3, generate_text(50, 6)),
    (4, None),
    (5, ""),
    (6, "Why?"),
]
BENCHMARK_ITEMS += [
    (7, ORIGINAL_QUESTION),
    (None, generate_text(51, 3)),
    (8, "What is the capital of Peru?"),
    (9, "Name 3 moons of Mars."),
]

CASES = {
    "verbatim": (
        f"{generate_text(1)} see {ORIGINAL_QUESTION} {generate_text(2)}",
        [1, 7],
    ),
    "upper case": (ORIGINAL_QUESTION.upper(), [1, 7]),
    "lower case and rewrapped": (ORIGINAL_QUESTION.lower().replace(" ", "\n"), [1, 7]),
    "every word capitalised": (ORIGINAL_QUESTION.title(), [1, 7]),
    "other values": (
        QUESTION_TEMPLATE.format(
            "Bo Lu", "Ike", "Bo Lu", "Ike", "Ike", "1,250", "ten", "7.50 euros", "her"
        ),
        [1, 7],
    ),
    "unrelated names in one name's slots": (
        QUESTION_TEMPLATE.format("Ana", "Ike", "Joe", "Kim", "Lea", 8, 9, "$4", "his"),
        [],
    ),
    "a short item, whole": (f"{generate_text(3)} {SHORT_QUESTION}", [2]),
    "part of a long item": (generate_text(4) + " " + generate_text(50, 6)[60:180], [3]),
    "one word edited": (
        generate_text(50, 2).replace(generate_text(50, 2).split()[7], "x")
        + " "
        + generate_text(50, 6)[82:],
        [3],
    ),
    "a few shared words": ("how much money will Bo need to pay for all that", []),
    "two items in a very long text": (
        f"{SHORT_QUESTION} {generate_text(5, 30_000)} {ORIGINAL_QUESTION}",
        [1, 2, 7],
    ),
    "items shorter than a window": (
        f"{generate_text(7)} WHAT IS THE CAPITAL OF PERU; name 3 moons of Mars",
        [8, 9],
    ),
    "an item shorter than a window, with other values": (
        "What is the capital of Chad? Name 4 moons of Mars.",
        [8, 9],
    ),
    "too short an item": ("Why?", []),
    "clean": (generate_text(6), []),
    "empty": ("", []),
    "null": (None, []),
}


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return constant_frame(spark, items, "item_id bigint, text string")


def expand_item_classes(leaks_df, benchmark_df):
    classes = collect_rows(
        get_item_classes(benchmark_df).distinct(), "item_id", "first_item_id"
    )
    rows = collect_by_id(leaks_df)
    return [
        row
        | {
            "item_ids": [
                item_id for item_id, first_id in classes if first_id in row["item_ids"]
            ]
        }
        for row in rows
    ]


@pytest.fixture(scope="module")
def verdicts(spark):
    texts = [text for text, _ in CASES.values()]
    docs_df = make_documents_df(
        spark,
        [
            *texts,
            (100, ORIGINAL_QUESTION),
            (100, ORIGINAL_QUESTION),
            (100, "Clean."),
            (None, generate_text(51, 3)),
        ],
    )
    return expand_item_classes(
        with_leaks(add_conflicting_columns(docs_df), make_benchmark_df(spark)),
        make_benchmark_df(spark),
    )


@pytest.mark.parametrize("case", CASES)
def test_detects_contamination(verdicts, case):
    row = verdicts[list(CASES).index(case)]
    expected_ids = CASES[case][1]
    assert (row["contaminated"], row["item_ids"], row["leaked_words"] > 0) == (
        bool(expected_ids),
        expected_ids,
        bool(expected_ids),
    )


def test_rows_with_duplicate_or_null_ids_are_checked_independently(verdicts):
    actual = [
        (row["doc_id"], row["contaminated"], row["item_ids"])
        for row in verdicts[len(CASES) :]
    ]
    assert actual == [
        (100, False, []),
        (100, True, [1, 7]),
        (100, True, [1, 7]),
        (None, True, []),
    ]


def test_only_contaminated_rows_are_dropped(spark):
    docs_df = add_conflicting_columns(
        make_documents_df(
            spark, [None, ORIGINAL_QUESTION, (1, "Clean."), (None, SHORT_QUESTION)]
        )
    )
    clean_rows = collect_by_id(drop_contaminated(docs_df, make_benchmark_df(spark)))
    assert clean_rows == [{"doc_id": 0, "text": None}, {"doc_id": 1, "text": "Clean."}]


def test_handles_empty_benchmark_or_corpus(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, [ORIGINAL_QUESTION, None]),
            make_benchmark_df(spark, []),
        ).count()
        == 2
    )
    assert with_leaks(make_documents_df(spark, []), make_benchmark_df(spark)).isEmpty()


def test_sample_corpus_matches_brute_force_substring_search(spark, sample_extract):
    items = table(sample_extract, "benchmark")
    expected = {
        doc["doc_id"]: [
            item["item_id"]
            for item in items
            if item["text"].upper() in doc["text"].upper()
        ]
        for doc in table(sample_extract, "documents")
    }
    assert sum(map(bool, expected.values())) > 10
    rows = collect_by_id(queries.benchmark_leaks(spark, sample_extract))
    assert {row["doc_id"]: row["item_ids"] for row in rows} == expected


def test_detects_item_contained_in_longer_item(spark):
    benchmark_df = make_benchmark_df(
        spark,
        [
            (
                1,
                f"{generate_text(60, 2)} so {SHORT_QUESTION} so {generate_text(61, 2)}",
            ),
            (2, SHORT_QUESTION),
        ],
    )
    [row] = collect_by_id(
        with_leaks(
            make_documents_df(spark, [f"{generate_text(3)} {SHORT_QUESTION}"]),
            benchmark_df,
        )
    )
    assert (row["contaminated"], row["item_ids"]) == (True, [2])


def test_detects_slot_heavy_items_with_substituted_values(spark):
    # Synthetic word problems written for this test.
    race_template = (
        "{} drove {} km in {} hours and {} drove {} km in {} hours. Who was faster?"
    )
    total_template = "What is the total of {} kg, {} g, {} mg, {} oz and {} lb?"
    sparse_template = "add {} km {} m and {} miles {} yards"
    items = [
        race_template.format("Tom", 120, 2, "Ann", 90, 3),
        total_template.format(1, 2, 3, 4, 5),
        sparse_template.format(1, 2, 3, 4),
    ]
    expected = {
        race_template.format("Bob", 150, 4, "Eve", 80, 5): ([0], 18),
        f"{generate_text(1)} {total_template.format(6, 7, 8, 9, 10)} {generate_text(2)}": (
            [1],
            16,
        ),
        f"{generate_text(3)} {sparse_template.format(6, 7, 8, 9)} {generate_text(4)}": (
            [2],
            10,
        ),
        race_template.format("Bob", 4, 4, "Bob", 4, 4): ([], 0),
        race_template.format("Bob", 150, 4, "Eve", 80, 5).replace("drove", "flew"): (
            [],
            0,
        ),
        "we sell 6 kg, 7 g, 8 mg, 9 oz and 10 lb, 11 km 12 m and 13 miles 14 yards": (
            [],
            0,
        ),
    }
    rows = collect_by_id(
        with_leaks(
            make_documents_df(spark, list(expected)),
            make_benchmark_df(spark, list(enumerate(items))),
        )
    )
    assert [(row["item_ids"], row["leaked_words"]) for row in rows] == list(
        expected.values()
    )


def test_reports_all_items_with_leaked_template_and_ignores_short_overlap(spark):
    variant = QUESTION_TEMPLATE.format(
        "Ana", "Ike", "Ana", "Ike", "Ike", 8, 9, "$4", "her"
    )
    items = [
        (1, ORIGINAL_QUESTION),
        (2, variant),
        (3, f"{generate_text(70, 1)} need to pay for all of the fruit"),
    ]
    [row] = expand_item_classes(
        with_leaks(
            make_documents_df(spark, [variant]), make_benchmark_df(spark, items)
        ),
        make_benchmark_df(spark, items),
    )
    assert row["item_ids"] == [1, 2]


def test_detects_short_and_numeric_items_verbatim_and_with_substituted_values(spark):
    # Synthetic questions written for this test.
    templates = [
        "What is {} * {} + {} - {} / {}?",
        "Sort the numbers:" + " {}," * 14,
        "Calculate the mean of" + " {}" * 10,
    ]
    templates += ["Convert {} miles per hour to km.", "{} " * 6]
    texts = [
        template.format(*range(40 * item_id + 10, 400))
        for item_id, template in enumerate(templates)
    ]
    benchmark_df = make_benchmark_df(spark, [*enumerate(texts), (5, "Why not?")])
    expected = {
        f"{generate_text(1)} {text} {generate_text(2)}": [item_id]
        for item_id, text in enumerate(texts)
    }
    expected |= {
        template.format(*(f"1,{n}.5" for n in range(200, 220))): [item_id]
        for item_id, template in enumerate(templates[:4])
    }
    expected |= {
        templates[4].format(*range(6)): [],
        "What is 1 + 2 * 3 - 4 / 5?": [],
        templates[0].format(*[7] * 5): [],
    }
    rows = collect_by_id(
        with_leaks(make_documents_df(spark, list(expected)), benchmark_df)
    )
    assert [row["item_ids"] for row in rows] == list(expected.values())
    assert collect_rows(
        get_item_classes(benchmark_df).where("NOT searched"), "item_id"
    ) == [(5,)]


def test_generated_item_leaks_match_regex_reference(spark):
    rng = random.Random(9)

    def fill_template(template: list[str]) -> str:
        numbers = iter(rng.sample(range(1000), len(template)))
        return " ".join(
            str(next(numbers)) if token == "#" else token for token in template
        )

    templates = [
        ["ka", *rng.choices(["lo", "mi", "#"], k=rng.randint(3, 5)), "zu"]
        for _ in range(25)
    ]
    texts = [
        fill_template(rng.choices(["ka", "lo", "mi", "#", "zu"], k=600))
        for _ in range(60)
    ]
    patterns = [" ".join(template).replace("#", r"\d+") for template in templates]
    expected = [
        [
            item_id
            for item_id, pattern in enumerate(patterns)
            if re.search(pattern, text)
        ]
        for text in texts
    ]
    benchmark_df = make_benchmark_df(
        spark, list(enumerate(map(fill_template, templates)))
    )
    assert 10 < sum(map(bool, expected)) < len(texts)
    assert [
        row["item_ids"]
        for row in expand_item_classes(
            with_leaks(make_documents_df(spark, texts), benchmark_df), benchmark_df
        )
    ] == expected


def test_shared_preamble_causes_no_false_matches_or_row_explosion(spark):
    items = [
        " ".join(generate_words(0, 20) + generate_words(seed, 15))
        for seed in range(1, 301)
    ]
    docs_df = make_documents_df(
        spark, [f"{generate_text(900)} {item}" for item in items[:100]]
    )
    rows = []
    items = make_benchmark_df(spark, list(enumerate(items)))
    assert (
        count_rows_shuffled(
            spark, lambda: rows.extend(collect_by_id(with_leaks(docs_df, items)))
        )
        < 200_000
    )
    assert [row["item_ids"] for row in rows] == [[item_id] for item_id in range(100)]
