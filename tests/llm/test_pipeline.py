"""Test the pipeline on a corpus that exercises all five stages. The email address is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from quarterbook.llm.corpus import tokenizer_file
from quarterbook.llm.pieces import MODEL_FILE
from quarterbook.operators.sizing import materialize
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, write_documents
from tests.support import records


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(23)
    bodies = [random_text(rng, 120) for _ in range(6)]
    benchmark_item = random_text(rng, 25)
    long_text = random_text(rng, 60_000)
    rows = [f"Accept all cookies\n{body}" for body in bodies[:5]]
    rows += [
        f"{bodies[0]} and more",
        f"{random_text(rng, 90)} {benchmark_item}",
        f"{bodies[5]} ann@mail.example",
        long_text,
        *EDGE_CASE_TEXTS,
    ]
    rows += [
        {"doc_id": 8, "text": long_text},
        {"doc_id": None, "text": random_text(rng, 99)},
        "spam and eggs " * 40,
    ]
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_item]}),
        tmp_path / "benchmark.parquet",
    )

    docs_df, row_counts = documents(spark, rows, "kept", "spans", "ids"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == documents(spark, []).dtypes
        row_counts.append(docs_df.count())
    expected = dict(enumerate(bodies[:5])) | {7: f"{bodies[5]} [EMAIL]", 8: long_text}
    assert row_counts == [11, 8, 7, 7]
    assert all(
        row["n_chars"] == len(row["text"])
        for row in records(docs_df)
        if row["doc_id"] != 8
    )

    tokenizer = SentencePieceProcessor(model_file=tokenizer_file(MODEL_FILE))
    encoded = records(corpus_pipeline.tokenise(spark, docs_df, str(tmp_path)))
    assert {row["doc_id"]: tokenizer.decode(row["ids"]) for row in encoded} == expected


def test_pipeline_handles_empty_input(spark, tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": ["one two three four five"]}),
        tmp_path / "benchmark.parquet",
    )
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []
