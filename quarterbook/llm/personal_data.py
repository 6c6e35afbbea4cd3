"""Redact personal data (PII) and the terms that would let a reader of the corpus infer the redacted values.

Protected entities are detected with regular expressions. A term's disclosure risk for an entity is their
pointwise mutual information (PMI) divided by the entity's information content (Sánchez and Batet, 2016):

    disclosure = log(P(entity | term) / P(entity)) / -log P(entity)

The score is 0 for an independent term and 1 for a term that only occurs with the entity. Probabilities are
relative document frequencies. A term that reaches the threshold is generalised to its prefix, or removed if
the prefix also reaches it. The implementation uses only built-in Spark functions.
"""

import codecs
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_prepend,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    decode,
    element_at,
    encode,
    explode,
    first,
    forall,
    greatest,
    inline,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from quarterbook.functions.arrays import binary_search_first, let
from quarterbook.llm.corpus import read_corpus
from quarterbook.llm.expressions import find_match_spans, prefix_scan
from quarterbook.operators.sizing import materialize
from quarterbook.operators.skew import skew_join

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_SPANS_TYPE = "array<struct<start: int, rank: int, end: int, kind: string, value: string, replacement: string>>"


@dataclass(frozen=True)
class EntityKind:
    """A protected entity type, defined by the matches of `pattern` that pass `is_valid`.

    `clue` is a cheaper prefilter regex that must match every text in which `pattern` matches.
    """

    name: str
    pattern: str
    clue: str = ""
    is_valid: Callable[[Column], Column] = lambda value: lit(True)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = aggregate(
        transform(split(reverse(_extract_digits(value)), ""), luhn_term),
        lit(0),
        lambda acc, x: acc + x,
    )
    return when(
        length(_extract_digits(value)).between(14, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


# The lookbehinds and possessive quantifiers do not affect the matches. Without them, a long run of letters or
# digits takes quadratic time or overflows the stack.
ENTITY_KINDS = (
    EntityKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    EntityKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        "[0-9]",
        _is_ipv4_address,
    ),
    EntityKind("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", _is_card_number),
    EntityKind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "[0-9]", _is_phone_number),
)


@dataclass(frozen=True)
class RedactionPolicy:
    """Entity types to redact and thresholds for sanitising related terms.

    A term is sanitised when its score is at least `disclosure`. If it co-occurs with the entity in fewer than
    `least_texts` distinct texts, the estimate is smoothed with one pseudo-document that contains the term but
    not the entity, because rare terms can co-occur by chance. Generalising a term truncates it to its first
    `stem_length` characters.
    """

    kinds: Sequence[EntityKind] = ENTITY_KINDS
    disclosure: float = 0.95
    least_texts: int = 3
    stem_length: int = 3


def _build_span(match: Column, rank: int, kind: Column, replacement: Column) -> Column:
    fields = {
        "start": match["start"],
        "rank": lit(rank),
        "end": match["end"],
        "kind": kind,
    }
    fields |= {"value": match["value"], "replacement": replacement}
    return struct(*(value.alias(name) for name, value in fields.items()))


def find_entity_spans(
    text: Column, kinds: Sequence[EntityKind] = ENTITY_KINDS
) -> Column:
    """Return the entity spans in a text, sorted by `start` and then by the order of `kinds`. Null text has no spans.

    Matches of each kind are leftmost and non-overlapping. Invalid ones are dropped without trying a shorter match.
    """

    def find_spans(kind: EntityKind) -> Column:
        valid_matches = F.filter(
            find_match_spans(text, kind.pattern),
            lambda match: kind.is_valid(match["value"]),
        )
        name = lit(kind.name)
        placeholder = lit(f"[{kind.name.upper()}]")
        return transform(
            valid_matches,
            lambda match: _build_span(match, kinds.index(kind), name, placeholder),
        )

    span_arrays = [
        when(
            text.rlike(prefilter),
            concat(*(find_spans(kind) for kind in kinds if kind.clue == prefilter)),
        ).otherwise(array())
        for prefilter in dict.fromkeys(kind.clue for kind in kinds)
    ]
    return sort_array(concat(*span_arrays))


def _stem(term: Column, policy: RedactionPolicy) -> Column:
    return concat(substring(term, 1, policy.stem_length), lit("*"))


def _extract_terms(text: Column, policy: RedactionPolicy) -> Column:
    """Return the distinct lowercased terms of a text and their stems."""
    words = transform(
        array_distinct(regexp_extract_all(text, lit(_TERM_PATTERN), 0)),
        lambda word: lower(word),
    )
    return let(
        words,
        lambda terms: array_union(
            terms, transform(terms, lambda term: _stem(term, policy))
        ),
    )


def _discloses(
    joint_docs: Column, term_docs: Column, total_docs: Column, policy: RedactionPolicy
) -> Column:
    """Check whether a term meets the disclosure threshold. Requires the `entity_documents` and `texts` columns."""
    pseudocount = (col("texts") < policy.least_texts).cast("int")
    information_content = log(total_docs / col("entity_documents"))
    pmi = log(joint_docs / (term_docs + pseudocount)) + information_content
    return (information_content > 0) & (pmi >= policy.disclosure * information_content)


def _find_exposed_entities(
    texts: DataFrame, total_docs: Column, policy: RedactionPolicy
) -> DataFrame:
    """Collect, per text, each `entity` that a term could disclose and its document frequency, `entity_documents`.

    A term found in exactly the entity's documents gives an upper bound on the score, so pruning by it is lossless.
    Entities found in exactly the same texts have identical statistics and are merged, which avoids a cross
    product of addresses and terms for a duplicated address list.
    """
    entity_hashes = array_distinct(
        transform("spans", lambda span: xxhash64(span["kind"], lower(span["value"])))
    )
    mentions = texts.select(
        "text_hash", "copies", explode(entity_hashes).alias("value")
    )
    entity_stats = mentions.groupBy("value").agg(
        bit_xor("text_hash").alias("entity"),
        F.sum("copies").alias("entity_documents"),
        count("*").alias("texts"),
    )
    entity_docs = col("entity_documents")
    exposed = skew_join(
        mentions,
        entity_stats.filter(_discloses(entity_docs, entity_docs, total_docs, policy)),
        ["value"],
    )
    return exposed.groupBy("text_hash").agg(
        collect_set(struct("entity", "entity_documents")).alias("entities")
    )


def _find_disclosing_terms(
    documents: DataFrame, pii_docs: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return the sorted `terms`, including stems, that disclose an entity of each `text_hash` in `pii_docs`."""
    texts = pii_docs.groupBy("text_hash").agg(
        count("*").alias("copies"),
        first("document.text").alias("text"),
        first("spans").alias("spans"),
    )
    texts = materialize(texts)
    total_docs = lit(documents.count())
    exposed_texts = texts.join(
        _find_exposed_entities(texts, total_docs, policy), "text_hash"
    )
    terms = _extract_terms(col("text"), policy)
    exposed_texts = materialize(
        exposed_texts.select("text_hash", "copies", "entities", terms.alias("terms"))
    )
    entity_terms = exposed_texts.select(
        "text_hash", "copies", "terms", inline("entities")
    )
    entity_terms = entity_terms.withColumn("term", explode("terms")).drop("terms")
    cooccurrences = entity_terms.groupBy("entity", "entity_documents", "term").agg(
        F.sum("copies").alias("joint_documents"), count("*").alias("texts")
    )

    doc_frequencies = (
        documents.select(explode(terms).alias("term")).groupBy("term").count()
    )
    pair_stats = skew_join(materialize(cooccurrences), doc_frequencies, ["term"])
    disclosing = pair_stats.filter(
        _discloses(col("joint_documents"), col("count"), total_docs, policy)
    ).select("entity", "term")
    matched = skew_join(
        entity_terms.select("text_hash", "entity", "term"),
        materialize(disclosing),
        disclosing.columns,
        "left_semi",
    )
    return materialize(
        matched.groupBy("text_hash").agg(sort_array(collect_set("term")).alias("terms"))
    )


def _find_term_spans(text: Column, terms: Column, policy: RedactionPolicy) -> Column:
    def build_term_span(word: Column) -> Column:
        value = word["value"]
        can_generalise = (length(value) > policy.stem_length) & binary_search_first(
            terms, _stem(lower(value), policy)
        ).isNull()
        kind = when(can_generalise, "generalised").otherwise("removed")
        return _build_span(
            word,
            len(policy.kinds),
            kind,
            when(can_generalise, _stem(value, policy)).otherwise("[REDACTED]"),
        )

    words = F.filter(
        find_match_spans(text, _TERM_PATTERN),
        lambda word: binary_search_first(terms, lower(word["value"])).isNotNull(),
    )
    return transform(words, build_term_span)


def _max_preceding_ends(spans: Column) -> Column:
    """Return the running maximum end offset before each span, followed by the overall maximum."""
    return prefix_scan(array_prepend(spans["end"], 0), greatest)


def _merge_term_spans(
    entity_spans: Column, term_spans: Column, policy: RedactionPolicy
) -> Column:
    """Merge entity and term spans in sorted order, dropping term spans contained in an entity."""

    def drop_nested_terms(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, i: (span["rank"] < len(policy.kinds))
                | (span["end"] > max_ends[i]),
            )

        return let(_max_preceding_ends(spans), filter_spans)

    return let(sort_array(concat(entity_spans, term_spans)), drop_nested_terms)


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text. The text is sliced as fixed-width UTF-32 for constant-time indexing."""

    def rewrite(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            content = substring(utf32, 4 * start + 1, 4 * greatest(end - start, lit(0)))
            return decode(concat(lit(codecs.BOM_UTF32_BE), content), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            return when(
                span["end"] > max_ends[i],
                concat(slice_text(max_ends[i], span["start"]), span["replacement"]),
            )

        return concat_ws(
            "",
            transform(spans, build_segment),
            slice_text(element_at(max_ends, -1), length(text)),
        )

    return let(
        encode(text, "UTF-32"),
        lambda utf32: let(_max_preceding_ends(spans), partial(rewrite, utf32)),
    )


def sanitise_documents(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return each row as a `document` struct, with its entity and disclosing-term `spans` and sanitised `text`.

    Terms are sanitised only in documents that contain the entity they disclose. Documents without entities,
    including null or empty ones, are returned unchanged and never shuffled. Texts are scanned without
    truncation. Spans of different kinds may overlap; ties on `start` follow the order of `policy.kinds`.
    Duplicate rows produce identical output rows, and all input columns of any name are preserved in `document`.
    """
    # Wrap the search in a generator so it is evaluated once per row even though the filters below reference it.
    spans = explode(
        array(find_entity_spans(col("text"), policy.kinds).cast(_SPANS_TYPE))
    ).alias("spans")
    scanned = documents.select(struct("*").alias("document"), spans)
    text = col("document.text")
    entities = col("spans")
    terms = col("terms")
    pii_docs = materialize(
        scanned.filter(size(entities) > 0).withColumn("text_hash", xxhash64(text))
    )
    with_terms = skew_join(
        pii_docs,
        _find_disclosing_terms(documents, pii_docs, policy),
        ["text_hash"],
        "left",
    )
    all_spans = when(terms.isNull(), entities).otherwise(
        _merge_term_spans(entities, _find_term_spans(text, terms, policy), policy)
    )
    to_redact = with_terms.select("document", explode(array(all_spans)).alias("spans"))
    unchanged = scanned.filter(size(entities) == 0).withColumn("text", text)
    return unchanged.unionByName(
        to_redact.withColumn("text", _replace_spans(text, col("spans")))
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts, the spans of its entities and disclosing terms, and its sanitised text."""

    def filter_by_kind(*kind_names: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kind_names))

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    kind_names = [kind.name for kind in ENTITY_KINDS]
    return sanitise_documents(
        read_corpus(spark, data_dir).select("doc_id", "text")
    ).select(
        "document.doc_id",
        *(
            size(filter_by_kind(name)).cast("bigint").alias(f"n_{name}")
            for name in kind_names
        ),
        sha2(format_spans(filter_by_kind(*kind_names)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        col("text").alias("sanitised_text"),
    )
