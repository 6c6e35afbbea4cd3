"""Quality filters: remove boilerplate lines repeated across a host's documents and reject low-quality documents.

Menus, cookie notices and licence lines appear in many documents from the same host. Line hashes are
counted and the frequent ones are joined back to the texts, using only built-in functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    inline,
    length,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from quarterbook.functions.arrays import binary_search_first, let
from quarterbook.llm.corpus import read_corpus
from quarterbook.operators.sizing import materialize
from quarterbook.operators.skew import skew_join

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_REPEAT_WINDOW_SIZE = 3

# Maximum number of frequent lines attached as an array to each row of a host. Hosts with more are joined per line.
LISTED_LINES = 4096


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for removing lines and rejecting documents.

    A line is removed if it appears in more than `line_documents` distinct texts of a host, regardless of host
    size. Set `line_share` to keep lines that appear in at most that fraction of the host's texts. A document
    fails the base checks if it has fewer than `least_words` words or more than `repeat_percent` of its words
    are in repeated n-grams. It is `depleted` if less than `least_left` of its non-whitespace characters remain.
    """

    line_documents: int = 4
    line_share: float | None = None
    least_words: int = 50
    repeat_percent: int = 50
    least_left: float = 0.4


def _text() -> Column:
    return coalesce("text", lit(""))


def _keys(host_col: str) -> tuple[Column, Column]:
    return xxhash64(col(host_col).isNull(), host_col).alias("host_hash"), xxhash64(
        _text()
    ).alias("text_hash")


def _remove_whitespace(text: Column) -> Column:
    return regexp_replace(replace(text, lit(" ")), r"[\x09-\x0D]", "")


def _line_hash(line: Column) -> Column:
    """Hash a line, ignoring case, whitespace and numeric values. Return null for a blank line."""
    normalized = lower(regexp_replace(_remove_whitespace(line), "[0-9]+", "0"))
    return when(line.rlike(_WORD), xxhash64(normalized))


def _explode_line_hashes(documents: DataFrame, host_col: str) -> DataFrame:
    hashes = transform(split(_text(), "\n"), _line_hash)
    # Add a null sentinel to every text so the same aggregation also counts the texts per host.
    line = explode(array_union(hashes, array(lit(None).cast("bigint")))).alias("line")
    return documents.select(*_keys(host_col), "text").select(
        "host_hash", "text_hash", line
    )


def find_frequent_lines(
    documents: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Return the `host_hash` and hashed `line` of each frequent line. Exact duplicate texts count once.

    Counting is partitioned by line and text, so large hosts and very common lines do not cause skew.
    """
    counts = (
        _explode_line_hashes(documents, host_col)
        .distinct()
        .groupBy("host_hash", "line")
        .count()
    )
    counts = materialize(counts.filter(col("count") > limits.line_documents))
    lines = counts.filter("line IS NOT NULL")
    if limits.line_share is not None:
        host_counts = counts.filter("line IS NULL").select(
            "host_hash", col("count").alias("texts")
        )
        lines = skew_join(lines, host_counts, ["host_hash"])
        lines = materialize(
            lines.filter(col("count") > limits.line_share * col("texts"))
        )
    return lines.select("host_hash", "line")


def _with_frequent_lines(
    documents: DataFrame, lines: DataFrame, host_col: str
) -> DataFrame:
    """Pair each `document` with sorted hashes of its host's `frequent` lines, including at least those it contains.

    Small arrays are attached to every row of the host, which avoids shuffling the texts as long as the arrays
    can be broadcast. Large arrays are never built: those hosts are joined per line to get one array per text.
    """

    def collect_hashes(df: DataFrame, output_col: str, *keys: str) -> DataFrame:
        return materialize(
            df.groupBy(*keys).agg(sort_array(collect_set("line")).alias(output_col))
        )

    large_hosts = materialize(
        lines.groupBy("host_hash")
        .count()
        .filter(col("count") > LISTED_LINES)
        .drop("count")
    )
    rows = documents.select(struct("*").alias("document"), *_keys(host_col))
    if large_hosts.isEmpty():
        rows = rows.withColumn("of_text", lit(None))
    else:
        large_host_lines = materialize(
            skew_join(lines, large_hosts, ["host_hash"], "left_semi")
        )
        text_lines = materialize(
            _explode_line_hashes(documents, host_col).filter("line IS NOT NULL")
        )
        per_text = collect_hashes(
            skew_join(text_lines, large_host_lines, ["host_hash", "line"], "left_semi"),
            "of_text",
            "host_hash",
            "text_hash",
        )
        rows = skew_join(rows, per_text, ["host_hash", "text_hash"], "left")
        lines = skew_join(lines, large_hosts, ["host_hash"], "left_anti")
    rows = skew_join(
        rows, collect_hashes(lines, "of_host", "host_hash"), ["host_hash"], "left"
    )
    return rows.select("document", coalesce("of_text", "of_host").alias("frequent"))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Each n-gram is packed into one integer: its hash, with its position in the low bits. Sorting makes equal
    n-grams adjacent, and their words are then compared to rule out hash collisions.
    """

    def build_sorted_keys(mask: Column) -> Column:
        def pack_key(word: Column, i: Column) -> Column:
            next_words = (words[i + offset] for offset in range(1, _REPEAT_WINDOW_SIZE))
            return xxhash64(word, *next_words).bitwiseOR(mask).bitwiseXOR(i)

        return sort_array(
            transform(
                F.slice(words, 1, size(words) - _REPEAT_WINDOW_SIZE + 1), pack_key
            )
        )

    def count_covered_words(keys: Column, mask: Column) -> Column:
        def get_start(rank: Column) -> Column:
            return keys[rank].bitwiseAND(mask).bitwiseXOR(mask).cast("int")

        def get_positions(rank: Column) -> Column:
            return sequence(get_start(rank), get_start(rank) + _REPEAT_WINDOW_SIZE - 1)

        def get_ngram(rank: Column) -> Column:
            return transform(get_positions(rank), lambda i: words[i])

        ranks = sequence(lit(1), size(keys) - 1)
        hash_matches = F.filter(
            ranks, lambda rank, previous: keys[rank] <= keys[previous].bitwiseOR(mask)
        )
        duplicates = F.filter(
            hash_matches, lambda rank: get_ngram(rank) == get_ngram(rank - 1)
        )
        positions = transform(
            duplicates,
            lambda rank: concat(get_positions(rank), get_positions(rank - 1)),
        )
        return size(array_distinct(flatten(positions)))

    position_mask = F.pow(lit(2), ceil(log2(size(words)))).cast("bigint") - 1
    count = let(
        position_mask,
        lambda mask: let(
            build_sorted_keys(mask), lambda keys: count_covered_words(keys, mask)
        ),
    )
    return when(size(words) > _REPEAT_WINDOW_SIZE, count).otherwise(0)


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of the text's `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words`."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))

    def build_metrics(words: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": let(
                lines,
                lambda non_blank: size(non_blank) - size(array_distinct(non_blank)),
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in metrics.items())
        )

    return let(regexp_extract_all(text, lit(_WORD), 0), build_metrics)


def _remove_lines(text: Column, frequent_hashes: Column) -> Column:
    def drop_flagged(lines: Column) -> Column:
        removed = F.filter(lines, lambda line: line["goes"])
        retained = F.filter(lines, lambda line: ~line["goes"])
        return struct(
            size(removed).cast("bigint").alias("n_removed_lines"),
            length(_remove_whitespace(concat_ws("", removed["content"])))
            .cast("bigint")
            .alias("removed_chars"),
            concat_ws("\n", retained["content"]).alias("text"),
        )

    def flag_line(line: Column) -> Column:
        is_frequent = binary_search_first(frequent_hashes, _line_hash(line)).isNotNull()
        return struct(line.alias("content"), is_frequent.alias("goes"))

    return let(transform(split(text, "\n"), flag_line), drop_flagged)


def evaluate_quality(
    documents: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Return each row as a `document` struct with its metrics, its `text` without frequent lines, and quality flags.

    `base_failed` applies to the original text, `depleted` to the cleaned text, and `kept` means neither is set.
    Null text is treated as empty and fails; rows with a null host are grouped as one host. Long texts are not
    truncated. Duplicate rows each get the same result, and other columns of any name are preserved in `document`.
    """
    rows = _with_frequent_lines(
        documents, find_frequent_lines(documents, limits, host_col), host_col
    )
    text = coalesce("document.text", lit(""))
    # Use a generator so the expensive structs are evaluated once, even if downstream filters reference them.
    combined = struct(
        compute_text_metrics(text).alias("measures"),
        _remove_lines(text, col("frequent")).alias("removal"),
    )
    metrics = rows.select("document", inline(array(combined))).select(
        "document", "measures.*", "removal.*"
    )
    n_words = col("n_words")
    n_chars = col("word_chars")
    failed = (n_words < limits.least_words) | (
        100 * col("n_repeat_words") > limits.repeat_percent * n_words
    )
    depleted = n_chars - col("removed_chars") < limits.least_left * n_chars
    return metrics.withColumns(
        {"base_failed": failed, "depleted": depleted, "kept": ~failed & ~depleted}
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return text metrics, boilerplate line counts and quality flags for every document."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    result_cols = "base_failed", "kept", "depleted", "n_removed_lines", "removed_chars"
    return evaluate_quality(read_corpus(spark, data_dir)).select(
        "document.doc_id", *metric_cols, *result_cols
    )
