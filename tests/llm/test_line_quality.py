"""Test the quality rules against reference SQL and hand-computed per-host results."""

import random
from itertools import product

import pytest

from quarterbook.llm import line_quality
from quarterbook.llm.line_quality import (
    QualityThresholds,
    evaluate_quality,
    quality_verdicts,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    is_jvm_only,
    random_texts_from_parts,
    random_text,
    run_reference_sql,
    write_documents,
)
from tests.support import assert_same_rows, records


def test_sample_verdicts_match_reference_sql_without_python_udfs(spark, sample_dir):
    verdicts_df = quality_verdicts(spark, sample_dir)
    assert_same_rows(verdicts_df, run_reference_sql(sample_dir, "quality_verdicts"))
    assert is_jvm_only(verdicts_df)


def test_edge_case_verdicts_match_reference_sql(spark, tmp_path, at_scale):
    rng = random.Random(3)
    texts = random_texts_from_parts(
        rng, ["a ", "b ", "A ", "\n", "\r\n", "\t", "#", "|<", "1", "é\u00a0"], 400
    )
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        random_text(rng, 49),
        random_text(rng, 50),
        random_text(rng, 70_000),
        "a b c d " * 9000,
    ]
    rows = [
        {"text": text, "source": rng.choice(["hot", "hot", "", None])} for text in texts
    ]
    data_dir = write_documents(tmp_path, rows)
    assert_same_rows(
        quality_verdicts(spark, data_dir),
        run_reference_sql(data_dir, "quality_verdicts"),
    )


def test_removes_boilerplate_per_host_and_counts_duplicate_texts_once(spark):
    rng = random.Random(4)
    boilerplate = random_text(rng, 45)
    duplicate_text = random_text(rng, 60)
    bodies = [random_text(rng, 80) for _ in range(4)] + [random_text(rng, 10)]
    rows = [
        {"source": "a", "text": f"Page {page}0 of  9\n{body}\n\n{boilerplate}"}
        for page, body in enumerate(bodies)
    ]
    rows += [{"source": "b", "text": f"{random_text(rng, 10)}\n{boilerplate}"}]
    rows += [{"doc_id": 6, "source": "a", "text": duplicate_text}] * 9
    rows[1]["text"] = rows[1]["text"].replace("Page", "\tPAGE")
    docs_df = documents(
        spark,
        [*rows, {"doc_id": None}],
        "kept",
        "line",
        "count",
        "frequent",
        "document",
        "host_hash",
    )
    verdicts = records(evaluate_quality(docs_df))
    actual = {
        row["document"]["doc_id"]: (
            row["n_removed_lines"],
            row["depleted"],
            row["kept"],
        )
        for row in verdicts
    }
    assert actual == dict.fromkeys(range(4), (2, False, True)) | {
        4: (2, True, False),
        5: (0, False, True),
        6: (0, False, True),
        None: (0, False, False),
    }
    assert {f"{body}\n" for body in bodies} | {duplicate_text, ""} < {
        row["text"] for row in verdicts
    }
    assert_same_rows([row["document"] for row in verdicts], records(docs_df))

    lenient_df = evaluate_quality(docs_df, QualityThresholds(line_share=5 / 6))
    assert not any(row["n_removed_lines"] for row in records(lenient_df))


@pytest.mark.parametrize("joined", [False, True])
def test_line_in_five_texts_is_removed_regardless_of_host_size(
    spark, at_scale, monkeypatch, joined
):
    if joined:
        monkeypatch.setattr(line_quality, "LISTED_LINES", 1)
    bodies = list(map("".join, product("abcdefghij", repeat=4)))
    shared_lines = (
        ["in twenty texts"] * 20 + ["in five texts"] * 5 + ["in four texts"] * 4
    )
    texts = [f"{line}\n{body}" for line, body in zip(shared_lines, bodies)] + bodies[
        len(shared_lines) :
    ]
    rows = [{"source": "large", "text": text} for text in texts]
    rows += [{"source": "small", "text": text} for text in texts[19:25]]
    actual = dict(
        evaluate_quality(documents(spark, rows))
        .select("document.doc_id", "text")
        .collect()
    )
    assert actual == dict(
        enumerate([*bodies[:25], *texts[25:], texts[19], *bodies[20:25]])
    )


def test_long_boilerplate_documents_are_flagged_as_depleted(spark):
    boilerplate = "\n".join(map("".join, product("abcdefghij", repeat=4)))
    verdicts_df = evaluate_quality(
        documents(spark, [f"{boilerplate}\n{title}" for title in "vwxyz"])
    )
    assert (
        verdicts_df.selectExpr("n_removed_lines", "depleted", "length(text)").collect()
        == [(10_000, True, 1)] * 5
    )


def test_empty_input_returns_no_verdicts(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
