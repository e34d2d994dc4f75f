"""Contract tests for the predefined queries: one row per input row, a scalable plan and recovery from executor loss."""

import pytest

from flowsieve.llm import queries
from tests.llm.support import EDGE_CASE_ROWS, generate_text
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    get_query_plan,
    write_tables,
)
from tests.test_recovery import simulate_executor_loss

BUILT_IN_ONLY = [
    queries.quality_rule_verdicts,
    queries.pseudonymized_texts,
    queries.benchmark_contamination,
]
QUERIES = [
    *BUILT_IN_ONLY,
    queries.toxicity_scores,
    queries.main_texts,
    queries.quality_scores,
    queries.repeated_passage_removal,
    queries.stored_token_index,
    queries.simhash_components,
    queries.sentence_piece_ids,
]
# The email address and benchmark item are synthetic.
ROWS = [*EDGE_CASE_ROWS, (8, f"{generate_text('item', 20)} jo@example.com")]


def write_input_tables(output_dir, rows):
    def make_table(schema, records):
        column_names = [field.split()[0] for field in schema.split(",")]
        return make_arrow_table(
            (dict(zip(column_names, record, strict=True)) for record in records), schema
        )

    labels = [
        (doc_id, *[(0, 1), (1, 0), (None, None)][i % 3])
        for i, (doc_id, _) in enumerate(rows)
    ]
    return write_tables(
        output_dir,
        documents=make_table("doc_id BIGINT, text STRING", rows),
        pages=make_table(
            "page_id BIGINT, html STRING, url STRING", ((*row, None) for row in rows)
        ),
        labels=make_table("doc_id BIGINT, quality INT, toxic INT", labels),
        benchmark=make_table(
            "item_id BIGINT, text STRING",
            [(0, generate_text("item", 20)), (None, None)],
        ),
    )


@pytest.mark.parametrize("query", QUERIES)
def test_returns_one_row_per_input_and_recovers_from_executor_loss(
    spark, tmp_path, written_plans, query
):
    result_df = query(spark, write_input_tables(tmp_path, ROWS))
    plans = "".join([*written_plans, get_query_plan(result_df)])
    assert not any(
        join in plans for join in ("CartesianProduct", "BroadcastNestedLoopJoin")
    )
    assert any(node in plans for node in ("EvalPython", "MapInArrow")) != (
        query in BUILT_IN_ONLY
    )

    baseline = result_df.toArrow()
    assert_same_rows(baseline.select([0]), [(doc_id,) for doc_id, _ in ROWS])
    simulate_executor_loss(spark)
    assert_same_rows(result_df, baseline)


@pytest.mark.parametrize("query", [*BUILT_IN_ONLY, queries.simhash_components])
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_input_tables(tmp_path, [])).collect() == []
