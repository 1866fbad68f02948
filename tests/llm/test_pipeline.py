"""Test the effect of each corpus pipeline stage, including on edge-case and empty input."""

from collections import Counter

import pytest

import corpus_pipeline
from hailmill.sources.scratch import materialise
from tests.llm.made_up import (
    documents,
    replace_words,
    preserves_clashing_columns,
    make_edge_case_documents,
    generate_text,
    table,
    with_clashing_columns,
)


def write_labels(spark, data_dir, rows):
    table(spark, rows, doc_id="bigint", quality="int").write.parquet(
        f"{data_dir}/labels.parquet"
    )


def run_stages_separately(spark, docs, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes = docs.dtypes
        docs = materialise(stage(spark, docs, str(data_dir)))
        assert docs.dtypes == input_dtypes or name == "packing"
        results[name] = docs.collect()
    return results


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = [
        (n, generate_text(80 + n, n), "hot" if n < 70 else f"small{n % 2}")
        for n in range(90)
    ]
    rows += [(100 + n, "BUY!! NOW!! " * (30 + n), "hot") for n in range(20)]
    rows += [(200, rows[75][1], "hot"), (201, replace_words(rows[76][1], 1, 1), "hot")]
    # This is a fake password.
    rows += [(202, f"{generate_text(300, 202)} password=kejdaxqo", "small0")]
    docs = documents(spark, rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    write_labels(spark, tmp_path, [(n, int(not 100 <= n < 200)) for n, *_ in rows])

    results = run_stages_separately(spark, docs, tmp_path)
    ids_by_stage = {
        name: {row.doc_id for row in stage_rows} for name, stage_rows in results.items()
    }
    assert ids_by_stage["quality"] == {*range(90), 200, 201, 202}
    assert (
        ids_by_stage["near_duplicates"] == ids_by_stage["secrets"] == {*range(90), 202}
    )
    (redacted_row,) = set(results["secrets"]) - set(results["near_duplicates"])
    assert redacted_row.text.endswith(
        "password=<SECRET>"
    ) and redacted_row.n_chars == len(redacted_row.text)
    # The weights are 46, 11 and 10, and "hot" also gets the first three slots of the second period.
    source_counts = Counter(row.source for row in results["mixing"])
    assert ids_by_stage["mixing"] < ids_by_stage["secrets"] and source_counts == {
        "hot": 49,
        "small0": 11,
        "small1": 10,
    }
    assert ids_by_stage["packing"] == ids_by_stage["mixing"]
    assert sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()) == sorted(
        results["packing"]
    )


@pytest.mark.parametrize(
    "rows", [make_edge_case_documents(), []], ids=["odd rows", "no rows"]
)
def test_handles_edge_case_and_empty_input_without_labels(spark, tmp_path, rows):
    write_labels(spark, tmp_path, [])
    results = run_stages_separately(
        spark, with_clashing_columns(documents(spark, rows)), tmp_path
    )
    assert len(results["quality"]) == len(rows)
    assert (
        preserves_clashing_columns(results["mixing"])
        == bool(results["packing"])
        == bool(rows)
    )
