import re
from collections import Counter
from functools import reduce

import pytest
import xxhash

from flowsieve.llm.decontamination import (
    ContaminationRule,
    find_contamination,
    flag_contaminated,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df

# Synthetic benchmark items: some share a template, one is repetitive, and some are short, empty or duplicated.
ITEMS = [
    *((size, generate_text(f"item {size}", size)) for size in (14, 30, 31, 70)),
    *(
        (100 + i, f"{generate_text('template', 40)} {generate_text(i, 9)}")
        for i in range(8)
    ),
    (200, "la la la la la la la la di"),
    (201, "Quux, zork!"),
    (202, None),
    (None, "..."),
    (14, generate_text("item 14", 14)),
]


def make_items_df(spark, rows):
    return make_df(spark, "item_id BIGINT, text STRING", rows)


def replace_words(text, *positions):
    return " ".join(
        "changed" if position in positions else word
        for position, word in enumerate(text.split())
    )


def hash_shingles(text, width):
    def hash_word(seed, word):
        return xxhash.xxh64_intdigest(word.encode(), seed)

    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [
        reduce(hash_word, words[start : start + width], 42)
        for start in range(len(words) - width + 1)
    ]


def compute_expected_leaks(rows, rule):
    """Yield the best match per document and item by brute force over all windows, skipping items with no shingles."""
    items = {
        item_id: Counter(hash_shingles(text, 5))
        for item_id, text in ITEMS
        if hash_shingles(text, 5)
    }
    item_frequency = Counter(shingle for item in items.values() for shingle in item)

    def sum_idf(shingles):
        return sum(
            (len(items) // item_frequency.get(shingle, 1)).bit_length()
            for shingle in shingles
        )

    def compute_simhash(counts):
        return [
            2 * sum_idf(s for s in counts.elements() if s >> bit & 1)
            > sum_idf(counts.elements())
            for bit in range(64)
        ]

    for doc_id, text in rows:
        shingles = hash_shingles(text, 5)
        for item_id, item in items.items():
            matches = []
            for start in range(
                max(
                    len(shingles) - item.total() + 1,
                    len(shingles) / item.total() >= rule.similarity,
                )
            ):
                window = Counter(shingles[start : start + item.total()])
                intersection = window & item
                similarity = (
                    sum_idf(intersection.elements())
                    / sum_idf((window | item).elements())
                    if intersection
                    else 0
                )
                if (
                    similarity >= rule.similarity
                    and sum(
                        map(bool.__ne__, compute_simhash(window), compute_simhash(item))
                    )
                    <= rule.radius
                ):
                    matches.append((similarity, -start))
            if matches:
                yield doc_id, item_id, max(matches)[0], -max(matches)[1]


@pytest.mark.usefixtures("as_if_large")
def test_contamination_matches_brute_force(spark):
    long_item = generate_text("item 70", 70)
    texts = [
        *(
            f"{generate_text(offset, offset)} {long_item.upper()}, {generate_text('after', 20)}"
            for offset in (0, 200, 263, 264, 265)
        ),
        *(
            f"{generate_text(position, 9)} {replace_words(long_item, position)} {generate_text('after', 9)}"
            for position in range(0, 70, 6)
        ),
        *(replace_words(long_item, position, 67) for position in range(2, 60, 8)),
        *(generate_text("item 70", size) for size in (50, 60, 69)),
        f"{generate_text('item 14', 14)} {generate_text('between', 300)} {generate_text('item 30', 30)} {generate_text('item 14', 14)}",
        f"{generate_text('template', 40)} {generate_text(3, 9)}",
        f"{generate_text('template', 40)} {generate_text('no item', 9)}",
        "la " * 300 + "di",
    ]
    rows = list(enumerate(texts))
    rule = ContaminationRule(radius=9)
    expected = list(compute_expected_leaks(rows, rule))
    assert (
        15
        < len(expected)
        < len(list(compute_expected_leaks(rows, ContaminationRule(radius=64))))
    )
    assert_same_rows(
        find_contamination(
            documents(spark, rows), make_items_df(spark, ITEMS[:13]), rule
        ),
        expected,
    )


def test_flags_edge_case_rows_by_their_own_text(spark):
    contaminated_rows = [
        (7, f"{generate_text('long', 12_000)} {generate_text('item 14', 14)}"),
        *[(None, "a quux zork b")] * 2,
    ]
    contaminated_rows += [
        (8, f"{generate_text('before', 9)} {generate_text('item 30', 30)}")
    ] * 3
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS + contaminated_rows), "similarity", "n", "words"
    )
    flags_df = flag_contaminated(docs_df, make_items_df(spark, ITEMS)).select(
        "doc_id", "text", "contaminated", "similarity", "n"
    )
    expected = [
        (*row, row in contaminated_rows, float(row in contaminated_rows), "clash")
        for row in EDGE_CASE_ROWS + contaminated_rows
    ]
    assert_same_rows(flags_df, expected)


def test_empty_benchmark_flags_no_documents(spark):
    flags_df = flag_contaminated(
        documents(spark, EDGE_CASE_ROWS), make_items_df(spark, [])
    )
    assert_same_rows(flags_df.select("contaminated"), [(False,)] * len(EDGE_CASE_ROWS))
