from collections import Counter
from random import Random

import pytest

from flowsieve.llm.quality_rules import Rule, apply_quality_rules
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, get_query_plan

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_brute_force_on_edge_case_and_repetitive_rows(spark):
    rng = Random(0)
    fragments = ["a ", "a ", "b ", "b\n", "#\t", "\n", "🙂\r\n"]
    rows = [
        *EDGE_CASE_ROWS,
        *((size, "".join(rng.choices(fragments, k=size))) for size in range(100)),
    ]
    result_df = apply_quality_rules(
        with_conflicting_columns(documents(spark, rows), "n_words", "kept")
    )
    assert_same_rows(
        result_df.select(*COUNT_COLUMNS),
        [compute_expected_counts(*row) for row in rows],
    )
    assert result_df.where("kept AND base_failed").isEmpty()
    assert not any(node in get_query_plan(result_df) for node in ("Exchange", "Python"))


def test_failed_rules_are_reported_by_name_and_bounds_are_inclusive(spark):
    texts = [
        generate_text(0, 50),
        generate_text(0, 50) + "#" * 5,
        generate_text(0, 50) + "#" * 6,
        "\n".join(f"- {generate_text(line, 9)}..." for line in range(9)),
        " ".join(f"item{i}" for i in range(50)),
        generate_text(0, 50).upper(),
    ]
    expected_failures = [
        [],
        [],
        ["symbols_per_word"],
        ["bullet_line_share", "ellipsis_line_share"],
        ["stop_word_share"],
    ]
    expected_failures.append(["capital_line_share"])
    result_df = apply_quality_rules(documents(spark, enumerate(texts))).select(
        "doc_id", "kept", "failed_rules"
    )
    assert_same_rows(
        result_df,
        [(doc_id, not names, names) for doc_id, names in enumerate(expected_failures)],
    )


def test_supports_custom_rules_and_empty_corpus(spark):
    docs_df = documents(spark, [(0, generate_text(0, 20)), (1, generate_text(0, 21))])
    rules = [Rule("n_words", high=20)]
    assert_same_rows(
        apply_quality_rules(docs_df, rules).select("doc_id", "kept"),
        [(0, True), (1, False)],
    )
    assert apply_quality_rules(docs_df.limit(0), rules).collect() == []
    with pytest.raises(ValueError, match="no such measure"):
        Rule("words", low=1)
