"""Test PII redaction against reference regexes and co-occurrence counts. All addresses and numbers are synthetic."""

import hashlib
import math
import random
import re
from collections import defaultdict

import pytest

from quarterbook.llm.personal_data import (
    ENTITY_KINDS,
    EntityKind,
    RedactionPolicy,
    personal_data_spans,
    sanitise_documents,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    is_jvm_only,
    random_texts_from_parts,
    random_text,
    write_documents,
)
from tests.support import assert_same_rows, read_records, records


def digits(value: str) -> list[int]:
    return [int(digit) for digit in re.sub("[^0-9]", "", value)]


def is_card(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits(value)))
    )
    return 14 <= len(digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_ENTITY_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}


def reference_entities(text: str | None) -> list[tuple[str, re.Match]]:
    candidates = [
        (kind, match)
        for kind, (pattern, _) in REFERENCE_ENTITY_RULES.items()
        for match in re.finditer(pattern, text or "")
    ]
    return sorted(
        (
            entity
            for entity in candidates
            if REFERENCE_ENTITY_RULES[entity[0]][1](entity[1][0])
        ),
        key=lambda e: e[1].start(),
    )


def reference_digests(data_dir: str) -> list[dict]:
    expected = []
    for document in read_records(data_dir, "documents"):
        entities = reference_entities(document["text"])
        serialised_spans = ",".join(
            f"{kind}:{match.start()}:{match.end()}" for kind, match in entities
        )
        counts = {
            f"n_{name}": sum(kind == name for kind, _ in entities)
            for name in REFERENCE_ENTITY_RULES
        }
        digest = hashlib.sha256(serialised_spans.encode()).hexdigest()
        expected.append(
            {"doc_id": document["doc_id"]} | counts | {"base_sha256": digest}
        )
    return expected


def test_sample_entities_match_reference_regexes(spark, sample_dir):
    spans_df = personal_data_spans(spark, sample_dir)
    assert is_jvm_only(spans_df)
    assert_same_rows(
        spans_df.drop("spans", "sanitised_text"), reference_digests(sample_dir)
    )


def test_fuzzed_entities_match_reference_regexes(spark, tmp_path, at_scale):
    parts = [
        "a@b.c",
        "_",
        "@",
        ".",
        "-",
        " ",
        "1",
        "25",
        "0000",
        "1.2.3.4",
        "256.",
        "4111 1111 1111 1111",
        "+1 (555) ",
    ]
    parts += ["010-9999", "😀", "é", "x", "+", "\n"]
    data_dir = write_documents(
        tmp_path,
        [
            *random_texts_from_parts(random.Random(5), parts, 1500),
            None,
            "",
            "a@b.c_d@e.f",
        ],
    )
    assert_same_rows(
        personal_data_spans(spark, data_dir).drop("spans", "sanitised_text"),
        reference_digests(data_dir),
    )


def reference_disclosures(texts: list[str], policy: RedactionPolicy) -> list[set[str]]:
    inverted_index = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for key in [
            *re.findall("[a-z0-9]+", text),
            *((kind, match[0]) for kind, match in reference_entities(text)),
        ]:
            inverted_index[key].add(doc_id)

    def discloses_entity(term: str, entity: tuple) -> bool:
        shared_doc_ids = inverted_index[term] & inverted_index[entity]
        prior = len(inverted_index[entity]) / len(texts)
        pseudocount = (
            len({texts[doc_id] for doc_id in shared_doc_ids}) < policy.least_texts
        )
        return (
            math.log(
                len(shared_doc_ids) / (len(inverted_index[term]) + pseudocount) / prior
            )
            / -math.log(prior)
            >= policy.disclosure
        )

    return [
        {
            term
            for term in text.split()[1:]
            for kind, match in reference_entities(text)
            if discloses_entity(term, (kind, match[0]))
        }
        for text in texts
    ]


def test_redacted_terms_match_reference_disclosures(spark, at_scale):
    rng = random.Random(6)
    policy = RedactionPolicy(disclosure=0.55, least_texts=2)
    texts = [
        f"{rng.choice([f'p{rng.randrange(12)}@x.example', 'nobody'])} {random_text(rng, 40)}"
        for _ in range(150)
    ]
    texts += rng.choices(texts, k=40)
    sanitised_rows = records(sanitise_documents(documents(spark, texts), policy))
    terms_by_doc = {
        row["document"]["doc_id"]: {span["value"] for span in row["spans"][1:]}
        for row in sanitised_rows
    }
    assert sum(map(len, terms_by_doc.values())) > 50 and terms_by_doc == dict(
        enumerate(reference_disclosures(texts, policy))
    )


@pytest.fixture(scope="module")
def sanitised(spark) -> dict:
    """Map each text in a small corpus to its sanitised form."""
    texts = [
        f"😀 The Zanzibar clinic of Marwick {word}: ann@mail.example."
        for word in ("opens", "closes", "moves")
    ]
    texts += [f"The clinic near the market, door {number}" for number in range(20)]
    texts += ["Quill wrote to bob@mail.example"] * 5 + [
        "\ufeffcall +30569309025904 or 10.0.0.1\ufeff!",
        "Agent Wren",
    ]
    texts += [*EDGE_CASE_TEXTS, "9" * 200_000, "a" * 200_000 + "@"]
    texts += ["1.1.1.1; " * 20_000, "a." * 50_000 + "a@b" + ".c" * 50_000]
    docs_df = documents(
        spark,
        [*texts, {"doc_id": None}],
        "spans",
        "terms",
        "text_hash",
        "document",
        "entity",
        "count",
    )
    sanitised_rows = records(
        sanitise_documents(
            docs_df,
            RedactionPolicy(kinds=(*ENTITY_KINDS, EntityKind("name", r"\bWren\b"))),
        )
    )
    assert_same_rows([row["document"] for row in sanitised_rows], records(docs_df))
    return {row["document"]["text"]: row["text"] for row in sanitised_rows}


def test_generalises_quasi_identifier_unless_prefix_is_also_identifying(sanitised):
    text = "😀 The Zanzibar clinic of Marwick opens: ann@mail.example."
    assert sanitised[text] == "😀 The [REDACTED] clinic [REDACTED] Mar* opens: [EMAIL]."


def test_few_duplicates_in_small_corpus_stay_below_disclosure_threshold(sanitised):
    assert sanitised["Quill wrote to bob@mail.example"] == "Quill wrote to [EMAIL]"


def test_redacts_name_that_only_occurs_with_rare_entity(spark):
    # The names and addresses are synthetic.
    texts = ["Quill wrote to bob@mail.example"] * 50
    texts += [
        "Yarrow wrote to eve@mail.example",
        "Yarrow spoke to eve@mail.example",
        "Vetch wrote to al@mail.example",
    ]
    sanitised_df = sanitise_documents(
        documents(spark, texts + ["nobody wrote or spoke to us"] * 10_000)
    ).filter("size(spans) > 0")
    assert {row["text"] for row in records(sanitised_df)} == {
        "[REDACTED] wrote to [EMAIL]",
        "[REDACTED] spoke to [EMAIL]",
        "Vetch wrote to [EMAIL]",
    }


def test_masks_overlapping_entities_once_and_supports_custom_kinds(sanitised):
    assert (
        sanitised["\ufeffcall +30569309025904 or 10.0.0.1\ufeff!"]
        == "\ufeffcall [PHONE] or [IP]\ufeff!"
    )
    assert sanitised["Agent Wren"] == "Agent [NAME]"


def test_preserves_texts_without_entities_and_scans_long_texts_in_full(sanitised):
    assert all(
        sanitised[text] == text
        for text in [
            *EDGE_CASE_TEXTS,
            "9" * 200_000,
            "The clinic near the market, door 3",
        ]
    )
    assert sanitised["1.1.1.1; " * 20_000] == "[IP]; " * 20_000
    assert sanitised["a." * 50_000 + "a@b" + ".c" * 50_000] == "[EMAIL]"


def test_empty_input_returns_no_rows(spark):
    assert sanitise_documents(documents(spark, [])).collect() == []
