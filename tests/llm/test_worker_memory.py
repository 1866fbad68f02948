"""Test that Python worker count and memory usage stay low, since Spark reuses workers across stages."""

import mmap
from pathlib import Path

import pyarrow as pa

import corpus_pipeline
from hailmill.llm.packing import pack_sequences
from tests.llm.made_up import documents, generate_text
from tests.llm.test_packing import get_tokenizer_path
from tests.llm.test_pipeline import write_labels


def test_quality_filter_training_uses_one_worker_per_task(
    spark, tmp_path, monkeypatch, capsys
):
    docs = documents(spark, [(n, generate_text(40 + n, n), "web") for n in range(8)])
    write_labels(spark, tmp_path, [(n, n % 2) for n in range(8)])
    map_in_arrow = type(docs).mapInArrow

    def map_and_explain(df, func, schema):
        mapped = map_in_arrow(df, func, schema)
        mapped.explain()
        return mapped

    monkeypatch.setattr(type(docs), "mapInArrow", map_and_explain)
    corpus_pipeline.filter_quality(spark, docs, str(tmp_path))
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "ArrowEvalPython" not in plan


def test_worker_releases_memory_after_each_packing_task(spark, monkeypatch):
    words_expr = "transform(sequence(1, 500), n -> conv(1000000 + (id * 500 + n) % 12000, 10, 36))"
    docs = spark.range(2000, numPartitions=1).selectExpr(
        "id doc_id", f"concat_ws(' ', {words_expr}) text"
    )
    map_in_arrow = type(docs).mapInArrow

    def get_anonymous_rss():
        _, resident_pages, file_pages, *_ = map(
            int, Path("/proc/self/statm").read_text().split()
        )
        return (resident_pages - file_pages) * mmap.PAGESIZE

    def map_with_memory_profiling(df, pack, schema):
        def measure_memory(batches):
            batches = list(batches)
            # Warm up: the first task loads state that persists for the worker's lifetime.
            list(pack(iter(batches)))
            pa.default_memory_pool().release_unused()
            baseline_rss = get_anonymous_rss()
            peak_rss = max(
                get_anonymous_rss() for _ in range(10) for _ in pack(iter(batches))
            )
            yield pa.record_batch(
                {
                    "taken": [peak_rss - baseline_rss],
                    "kept": [get_anonymous_rss() - baseline_rss],
                }
            )

        return map_in_arrow(df, measure_memory, "taken bigint, kept bigint")

    monkeypatch.setattr(type(docs), "mapInArrow", map_with_memory_profiling)
    ((allocated_bytes, retained_bytes),) = pack_sequences(
        docs, get_tokenizer_path(), 1
    ).collect()
    assert retained_bytes < allocated_bytes / 3
