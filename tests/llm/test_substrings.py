from random import Random

import pytest

from flowsieve.llm import packed_shuffle, queries, sql
from flowsieve.llm.substrings import longest_shared_passages, remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_matches_sql, assert_same_rows


def compute_expected_removals(rows, ngram_size):
    def extract_ngrams(text):
        words = split_words(text)
        return [
            tuple(words[start : start + ngram_size])
            for start in range(len(words) - ngram_size + 1)
        ]

    def rank(doc_id):
        return 2**63 if doc_id is None else doc_id

    rows_by_id_desc = sorted(rows, key=lambda row: -rank(row[0]))
    min_rank_by_ngram = {
        ngram: rank(doc_id)
        for doc_id, text in rows_by_id_desc
        for ngram in extract_ngrams(text)
    }
    for doc_id, text in rows:
        starts = [
            start
            for start, ngram in enumerate(extract_ngrams(text))
            if min_rank_by_ngram[ngram] < rank(doc_id)
        ]
        removed_positions, words = {
            start + offset for start in starts for offset in range(ngram_size)
        }, split_words(text)
        yield doc_id, " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        ), len(words), len(removed_positions)


@pytest.mark.usefixtures("as_if_large")
def test_removal_matches_brute_force_on_skewed_passages(spark, monkeypatch):
    monkeypatch.setattr(packed_shuffle, "RECORDS_PER_BUCKET", 60)
    monkeypatch.setattr(packed_shuffle, "MAX_FAN_OUT", 12)
    rng = Random(0)
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (rng.randrange(10, 500), " ".join(rng.choices("ab", k=size)))
            for size in range(80)
        ),
        *(
            (
                doc_id,
                f"{generate_text(doc_id, 5)}\n{generate_text('shared', 60)}\t{generate_text(-doc_id, 5)}",
            )
            for doc_id in range(600, 645)
        ),
        *(
            (700 + size, f"x{size} {generate_text('shared', size)} y{size}")
            for size in (12, 13, 14)
        ),
        (800, " ".join([generate_text("own", 20)] * 3)),
    ]
    result_df = remove_repeated_passages(
        with_conflicting_columns(
            documents(spark, rows), "n_words", "_marks", "size"
        ).repartition(3)
    )
    assert_same_rows(
        result_df.select("doc_id", "text", "n_words", "n_removed"),
        compute_expected_removals(rows, 13),
    )


def test_removed_spans_report_offset_and_length(spark):
    rows = [(1, "a b c d x y z"), (2, "q a b c d q x y z")]
    result_row = (
        remove_repeated_passages(documents(spark, rows), window_words=3)
        .where("doc_id = 2")
        .first()
    )
    assert (result_row.text, [tuple(span) for span in result_row.removed_spans]) == (
        "q q",
        [(1, 4), (6, 3)],
    )


def test_window_size_doubles_until_no_shared_passage_remains(spark):
    rows = [
        (1, generate_text("shared", 40)),
        (2, generate_text("shared", 35)),
        (3, generate_text("shared", 31)),
        (4, generate_text("shared", 15)),
    ]
    assert_same_rows(
        longest_shared_passages(documents(spark, rows), first_length=16),
        [(1, 32), (2, 32), (3, 16)],
    )


def test_removal_matches_reference_sql_on_sample_corpus(spark, sample_dir):
    assert_matches_sql(
        queries.repeated_passage_removal(spark, sample_dir),
        sql.REPEATED_PASSAGE_REMOVAL,
        sample_dir,
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
