"""The stages one after another, on a corpus with something planted for each of them."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tallyloom.llm.tables import store
from tests.llm.support import EDGE_CASE_ROWS, create_corpus, generate_text
from tests.support import to_multiset

BENCHMARK_ITEM = generate_text(7000, 30)


def write_benchmark(data_dir) -> str:
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_affects_only_expected_documents(spark, tmp_path):
    texts = [generate_text(n) for n in range(80)]
    texts += [generate_text(n).replace(" ", "### ") for n in range(80, 90)]
    # The password is a dummy value.
    texts += [
        texts[1],
        f"{texts[2]} More.",
        f"{generate_text(92)} {BENCHMARK_ITEM}",
        f"{generate_text(93)} password=made-up",
    ]
    documents_df, data_dir = create_corpus(
        spark, texts + EDGE_CASE_ROWS
    ), write_benchmark(tmp_path)
    columns, dropped_ids = documents_df.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, documents_df = documents_df, store(
            stage(spark, documents_df, data_dir), name
        )
        assert documents_df.columns == columns
        dropped_ids[name] = {
            doc_id
            for (doc_id,) in to_multiset(input_df.select("doc_id"))
            - to_multiset(documents_df.select("doc_id"))
        }

    assert dropped_ids == {
        "quality_classifier": {*range(80, 90), 901, 902, 903, None},
        "jaccard_join": {90, 91, 906, 907},
        "benchmark_decontamination": {92},
        "secret_scan": set(),
    }
    assert (
        documents_df.filter("doc_id = 93").first().text
        == f"{generate_text(93)} <redacted>"
    )
    mixed_df = corpus_pipeline.STAGES[-1][1](spark, documents_df, data_dir)
    n_input_words, n_mixed_words = (
        sum(len(row.text.split()) for row in df.collect())
        for df in (documents_df, mixed_df)
    )
    assert n_input_words < n_mixed_words <= 2 * n_input_words


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    create_corpus(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, write_benchmark(tmp_path)).collect() == []
