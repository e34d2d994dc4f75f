"""End-to-end pipeline tests on a synthetic corpus containing a fake insult, benchmark item and IP address."""

from itertools import pairwise

import corpus_pipeline
from flowsieve.sources.scratch import Workspace
from flowsieve.sources.tables import read_table
from tests.llm.support import EDGE_CASE_ROWS, generate_text, with_conflicting_columns
from tests.support import make_arrow_table, write_tables


def write_corpus(output_dir, rows, toxic_ids=()):
    records = [
        {"doc_id": doc_id, "text": text, "n_chars": None} for doc_id, text in rows
    ]
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id in toxic_ids)}
        for doc_id in range(100, 200)
    ]
    return write_tables(
        output_dir,
        documents=make_arrow_table(
            records,
            "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
        ),
        labels=make_arrow_table(labels, "doc_id BIGINT, toxic INT"),
        benchmark=make_arrow_table(
            [{"item_id": 0, "text": generate_text("item", 20)}],
            "item_id BIGINT, text STRING",
        ),
    )


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    toxic_ids = {*range(100, 200, 4), 200}
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (doc_id, generate_text(doc_id, 50) + " zorkface" * (doc_id in toxic_ids))
            for doc_id in range(100, 201)
        ),
        (300, generate_text("long", 12_001)),
        (301, f"{generate_text(301, 50)} {generate_text('item', 20)}"),
        (302, f"{generate_text(302, 50)} 203.0.113.9"),
    ]
    data_dir = write_corpus(tmp_path / "tables", rows, toxic_ids)
    workspace = Workspace(str(tmp_path / "work"))
    stage_dfs = [
        with_conflicting_columns(
            read_table(spark, data_dir, "documents"),
            "score",
            "predicted",
            "kinds",
            "fingerprint",
        )
    ]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(workspace.store(stage(spark, stage_dfs[-1], data_dir), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    stage_rows = [{row.doc_id: row for row in df.collect()} for df in stage_dfs]
    dropped_ids = [
        before.keys() - after.keys() for before, after in pairwise(stage_rows)
    ]
    assert dropped_ids == [toxic_ids, {2, 3, None, 300}, {301}, set(), set()]
    assert "203.0.113.9" not in stage_rows[4][302].text and stage_rows[4][
        302
    ].n_chars == len(stage_rows[4][302].text)
    assert (
        stage_rows[4][101] == stage_rows[0][101]
        and stage_rows[5][302].round_trip
        and stage_rows[5][1].ids == []
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
