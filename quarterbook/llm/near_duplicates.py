"""Group near-duplicate documents using SetSketch LSH, verifying candidates with exact Jaccard similarity.

Only the connected components are needed, not every edge, which avoids quadratic cost on large groups:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives that match in a band of registers share an LSH bucket. Each member is compared with the
   bucket's pivot, first by estimated and then by exact similarity. This connects most groups.
3. Buckets that still contain multiple components are searched exhaustively. Members with too few shingles
   in other components cannot match and are pruned first, which removes those that only share boilerplate.
   The rest are compared across components in tiles of bounded size, and each tile emits only new edges.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    nvl,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from quarterbook.llm.arrays import (
    Ragged,
    chunks,
    find_words,
    hash_spans,
    is_whitespace,
    concat_ranges,
    shingle_sets,
    slice_text_batches,
)
from quarterbook.llm.corpus import (
    Batches,
    broadcast_if_small,
    map_batches,
    read_corpus,
    valid_utf8_text,
)
from quarterbook.llm.set_sketch import (
    NUM_REGISTERS,
    JointEstimator,
    pack_registers,
    sketch,
    unpack_registers,
)
from quarterbook.operators.graphs import connected_components
from quarterbook.operators.sizing import materialize
from quarterbook.operators.skew import skew_join

# Limits the number of pairs whose registers a task holds in memory at once.
_PAIRS_PER_BATCH = 32_768


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Two documents match if their Jaccard similarity on shingles of `shingle_words` words is at least `percent`.
    With 4 registers per band, the LSH false-negative rate is 5 in a million at 75% similarity and 5 in
    100 million at 80%; use narrower bands for a lower `percent`. Each tile contains two blocks of about
    `block_shingles` shingles.
    """

    percent: int = 75
    shingle_words: int = 5
    band_registers: int = 4
    block_shingles: int = 100_000

    def __post_init__(self) -> None:
        if NUM_REGISTERS % self.band_registers or not 0 < self.percent <= 100:
            raise ValueError(
                f"band_registers must divide {NUM_REGISTERS}, and percent must be from 1 to 100"
            )

    def sets(self, texts: pa.Array) -> Ragged:
        """Return each text's hashed shingle set, after ASCII lowercasing and splitting on ASCII whitespace."""
        text_bytes = Ragged.of_texts(pc.ascii_lower(texts))
        starts, lengths = find_words(text_bytes, ~is_whitespace(text_bytes.values))
        word_hashes = Ragged(
            hash_spans(text_bytes.values, starts.values, lengths), starts.offsets
        )
        return shingle_sets(word_hashes, self.shingle_words)

    def suffices(self, overlap, left_size, right_size):
        """Check whether sets of the given sizes sharing `overlap` shingles meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (left_size + right_size - overlap)

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two sorted shingle sets meets the threshold."""
        overlap = np.count_nonzero(
            right.take(np.searchsorted(right, left), mode="clip") == left
        )
        return self.suffices(overlap, len(left), len(right))


def _sketch_texts(batches: Batches, likeness: SimilarityConfig) -> Batches:
    for batch in slice_text_batches(batches):
        sets = likeness.sets(batch["text"])
        digests = pa.array([xxhash.xxh3_128_digest(row) for row in sets], pa.binary())
        columns = [batch["doc_id"], sets.lengths, digests, pack_registers(sketch(sets))]
        yield pa.record_batch(
            columns, ["doc_id", "n_shingles", "set_digest", "registers"]
        )


def sketch_documents(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `set_digest` (hash of its shingle set) and SetSketch `registers`."""
    schema = "doc_id bigint, n_shingles bigint, set_digest binary, registers binary"
    texts = documents.select(col("doc_id").cast("bigint"), valid_utf8_text())
    return map_batches(texts, partial(_sketch_texts, likeness=likeness), schema)


def _bucket_members(
    representatives: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the non-pivot members of each LSH bucket with multiple documents, along with the bucket's `pivot`.

    The pivot is the member with the largest total size of shared buckets. Among edited copies this is the
    original, and among documents sharing boilerplate it is the one with the least unique text.
    """
    band_bytes = 2 * likeness.band_registers
    band = explode(
        sequence(lit(0), lit(NUM_REGISTERS // likeness.band_registers - 1))
    ).alias("band")
    bucket = xxhash64(
        "band", substring("registers", col("band") * band_bytes + 1, band_bytes)
    ).alias("bucket")
    banded = representatives.select("doc_id", "registers", band).select(
        "doc_id", "band", bucket
    )
    bucket_sizes = materialize(banded.groupBy("bucket").count().filter("count > 1"))
    total_bucket_size = (
        F.sum("count").over(Window.partitionBy("doc_id")).alias("company")
    )
    members = materialize(
        skew_join(banded, bucket_sizes, ["bucket"]).select(
            "bucket", "band", "doc_id", total_bucket_size
        )
    )
    pivots = members.groupBy("bucket").agg(
        F.min(struct(-col("company"), "doc_id"))["doc_id"].alias("pivot")
    )
    return materialize(
        skew_join(members.drop("company"), pivots, ["bucket"]).filter("doc_id != pivot")
    )


def _join_pair_attributes(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join `attributes` to both sides of each (`doc_id`, `pivot`) pair, prefixing pivot columns with `pivot_`."""
    pivot_names = {
        name: "pivot" if name == "doc_id" else f"pivot_{name}"
        for name in attributes.columns
    }
    return skew_join(pairs, attributes.withColumnsRenamed(pivot_names), ["pivot"]).join(
        attributes, "doc_id"
    )


def _filter_by_estimated_similarity(
    batches: Batches, likeness: SimilarityConfig
) -> Batches:
    for batch in batches:
        registers = unpack_registers(batch["registers"]), unpack_registers(
            batch["pivot_registers"]
        )
        estimator = JointEstimator(
            *registers,
            batch["n_shingles"].to_numpy(),
            batch["pivot_n_shingles"].to_numpy(),
        )
        yield batch.select(["doc_id", "pivot"]).filter(
            estimator.may_reach(likeness.percent / 100)
        )


def _filter_by_exact_similarity(
    batches: Batches, likeness: SimilarityConfig
) -> Batches:
    for batch in slice_text_batches(batches):
        pivots = batch["pivot_text"].dictionary_encode()
        pivot_sets, doc_sets = likeness.sets(pivots.dictionary), likeness.sets(
            batch["text"]
        )
        is_match = [
            likeness.links(doc_set, pivot_sets[i])
            for doc_set, i in zip(doc_sets, pivots.indices.to_pylist())
        ]
        yield pa.record_batch({"a": batch["pivot"], "b": batch["doc_id"]}).filter(
            np.array(is_match, bool)
        )


def _find_pivot_edges(
    members: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Return verified member-pivot edges. Texts are shuffled only for pairs that pass the sketch filter."""
    pairs = _join_pair_attributes(
        materialize(members.select("doc_id", "pivot").distinct()), sketches
    )
    candidates = map_batches(
        pairs,
        partial(_filter_by_estimated_similarity, likeness=likeness),
        "doc_id bigint, pivot bigint",
    )
    candidate_texts = _join_pair_attributes(materialize(candidates), texts)
    return map_batches(
        candidate_texts,
        partial(_filter_by_exact_similarity, likeness=likeness),
        "a bigint, b bigint",
    )


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, each labelled with its `component`."""
    labelled = members.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labelled = materialize(
        labelled.select(
            "bucket", "band", "doc_id", nvl("component", "doc_id").alias("component")
        )
    )
    mixed_buckets = (
        labelled.groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    return materialize(
        skew_join(labelled, mixed_buckets.select("bucket"), ["bucket"], "left_semi")
    )


def _shingle_texts(batches: Batches, likeness: SimilarityConfig) -> Batches:
    for batch in slice_text_batches(batches):
        sets = likeness.sets(batch["text"])
        shingles = Ragged(sets.values.view(np.int64), sets.offsets).lists()
        yield batch.select(["doc_id", "component"]).append_column("shingles", shingles)


def _count_cross_component_shingles(
    unresolved: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Count each document's shingles found in other components as `n_foreign`, an upper bound on any new overlap."""
    documents = (
        unresolved.select("doc_id", "component").distinct().join(texts, "doc_id")
    )
    schema = "doc_id bigint, component bigint, shingles array<bigint>"
    sets = materialize(
        map_batches(documents, partial(_shingle_texts, likeness=likeness), schema)
    )
    shingles = sets.select("doc_id", "component", explode("shingles").alias("shingle"))
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    matched = skew_join(
        shingles,
        materialize(shared_shingles.select("shingle")),
        ["shingle"],
        "left_semi",
    )
    return matched.groupBy("doc_id").agg(count("*").alias("n_foreign"))


def _build_tiles(
    unresolved: DataFrame, features: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Split each bucket into tiles of `left` and `right` blocks that cover every cross-component pair once.

    The largest component gets dedicated blocks, which are never paired with each other. The cost for a very
    large component with a few outliers is therefore linear rather than quadratic.
    """
    weights = features.select(
        "doc_id", (col("n_shingles") + NUM_REGISTERS).alias("weight")
    )
    members = materialize(unresolved.join(weights, "doc_id"))
    component_weights = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    layouts = component_weights.groupBy("bucket").agg(
        F.max(struct("weight", "component"))["component"].alias("largest"),
        ceil(F.max("weight") / likeness.block_shingles).alias("inner"),
        ceil((F.sum("weight") - F.max("weight")) / likeness.block_shingles).alias(
            "outer"
        ),
    )
    with_layout = skew_join(members, layouts.filter(col("outer") > 0), ["bucket"]).join(
        features, "doc_id"
    )
    n_inner = col("inner")
    n_outer = col("outer")
    in_largest = col("component") == col("largest")
    doc_hash = xxhash64("doc_id")
    block = when(in_largest, n_outer + pmod(doc_hash, n_inner)).otherwise(
        pmod(doc_hash, n_outer)
    )
    paired_block = explode(
        sequence(lit(0), when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1)
    )
    replicated = with_layout.withColumn("block", block).withColumn(
        "partner", paired_block
    )
    replicated = replicated.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    member = struct("component", *features.columns)
    tiles = replicated.groupBy("bucket", "band", "low", "high").agg(
        collect_list(when(col("block") == col("low"), member)).alias("left"),
        collect_list(when(col("block") > col("low"), member)).alias("right"),
    )
    is_diagonal = col("low") == col("high")
    right = when(is_diagonal, col("left")).otherwise(col("right"))
    return tiles.select(
        "band", is_diagonal.alias("is_diagonal"), "left", right.alias("right")
    )


class _TileSide:
    """The members on one side of a batch of tiles, as flat arrays."""

    def __init__(self, blocks: pa.Array, likeness: SimilarityConfig):
        members = blocks.flatten()
        self.counts = blocks.value_lengths().to_numpy().astype(np.int64)
        self.component, self.size, self.foreign = (
            members.field(name).to_numpy()
            for name in ("component", "n_shingles", "n_foreign")
        )
        self.registers = unpack_registers(members.field("registers"))
        self.sets = likeness.sets(members.field("text"))


def _tile_candidates(
    batch: pa.RecordBatch, left: _TileSide, right: _TileSide, likeness: SimilarityConfig
):
    """Yield (`left`, `right`) index pairs for exact verification, each only in its first matching band."""
    tile_idx = np.repeat(np.arange(batch.num_rows), left.counts)
    band = batch["band"].to_numpy()[tile_idx]
    is_diagonal = batch["is_diagonal"].to_numpy(zero_copy_only=False)[tile_idx]
    right_starts = (np.cumsum(right.counts) - right.counts)[tile_idx]
    n_pairs = right.counts[tile_idx]
    for rows in chunks(n_pairs, _PAIRS_PER_BATCH):
        i = np.repeat(np.arange(rows.start, rows.stop), n_pairs[rows])
        j = concat_ranges(right_starts[rows], n_pairs[rows])
        left_component = left.component[i]
        right_component = right.component[j]
        mask = np.where(
            is_diagonal[i],
            left_component < right_component,
            left_component != right_component,
        )
        mask &= likeness.suffices(
            np.minimum(left.foreign[i], right.foreign[j]), left.size[i], right.size[j]
        )
        i, j = i[mask], j[mask]
        shape = (
            len(i),
            NUM_REGISTERS // likeness.band_registers,
            likeness.band_registers,
        )
        mask = (left.registers[i] == right.registers[j]).reshape(shape).all(
            axis=2
        ).argmax(axis=1) == band[i]
        i, j = i[mask], j[mask]
        estimator = JointEstimator(
            left.registers[i], right.registers[j], left.size[i], right.size[j]
        )
        mask = estimator.may_reach(likeness.percent / 100)
        yield from zip(i[mask].tolist(), j[mask].tolist())


def _find_root(parents: dict[int, int], node: int) -> int:
    while (parent := parents.get(node, node)) != node:
        parents[node] = parents.get(parent, parent)
        node = parent
    return node


def _search_tiles(batches: Batches, likeness: SimilarityConfig) -> Batches:
    for batch in batches:
        left = _TileSide(batch["left"], likeness)
        right = _TileSide(batch["right"], likeness)
        parents: dict[int, int] = {}
        for i, j in _tile_candidates(batch, left, right, likeness):
            left_root = _find_root(parents, left.component[i])
            right_root = _find_root(parents, right.component[j])
            if left_root != right_root and likeness.links(left.sets[i], right.sets[j]):
                parents[left_root] = right_root
        yield pa.record_batch(
            {
                "a": np.fromiter(parents.values(), np.int64),
                "b": np.fromiter(parents, np.int64),
            }
        )


def _find_duplicate_components(
    representatives: DataFrame, documents: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return a (`node`, `component`) row for each representative that has at least one near-duplicate."""
    members = _bucket_members(representatives, likeness)
    candidate_ids = broadcast_if_small(
        materialize(
            members.selectExpr("explode(array(doc_id, pivot)) AS doc_id").distinct()
        )
    )
    texts = materialize(documents.join(candidate_ids, "doc_id", "left_semi").distinct())
    sketches = representatives.join(candidate_ids, "doc_id", "left_semi").select(
        "doc_id", "n_shingles", "registers"
    )
    components = connected_components(
        _find_pivot_edges(members, sketches, texts, likeness)
    )

    unresolved = _find_unresolved_members(members, components)
    if unresolved.isEmpty():
        return components
    features = _count_cross_component_shingles(unresolved, texts, likeness).join(
        sketches, "doc_id"
    )
    candidates = features.filter(
        likeness.suffices(col("n_foreign"), col("n_foreign"), col("n_shingles"))
    )
    tiles = _build_tiles(
        unresolved, materialize(candidates.join(texts, "doc_id")), likeness
    )
    new_edges = map_batches(
        tiles, partial(_search_tiles, likeness=likeness), "a bigint, b bigint"
    )
    return connected_components(
        components.selectExpr("component AS a", "node AS b").union(new_edges)
    )


def group_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (its group's minimum id) and `kept` (true for that id).

    A `text` shorter than one shingle counts as one shingle. A null or wordless text has none and forms a
    singleton group. Texts are compared without truncation, using 64-bit shingle hashes. Rows with a null
    `doc_id` are dropped, duplicate input rows produce duplicate output rows, and other columns are ignored.
    Distinct texts need distinct ids; texts that share an id also share their edges.
    """
    documents = documents.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint"), valid_utf8_text()
    )
    sketches = materialize(sketch_documents(documents, likeness))
    min_aggs = [
        F.min(name).alias(name) for name in ("doc_id", "n_shingles", "registers")
    ]
    representatives = materialize(
        sketches.filter("n_shingles > 0").groupBy("set_digest").agg(*min_aggs)
    )

    components = _find_duplicate_components(representatives, documents, likeness)
    component_ids = components.groupBy("component").agg(
        F.min("node").alias("component_id")
    )
    labelled = skew_join(components, component_ids, ["component"]).select(
        col("node").alias("doc_id"), "component_id"
    )
    component_id = coalesce("component_id", "doc_id").alias("component_id")
    component_by_digest = representatives.join(labelled, "doc_id", "left").select(
        "set_digest", component_id
    )
    result = skew_join(
        sketches.drop("registers"), component_by_digest, ["set_digest"], "left"
    )
    return result.select(
        "doc_id",
        "n_shingles",
        component_id,
        (col("doc_id") == component_id).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum `doc_id` in each group, with all its columns. Drop rows with a null `doc_id`."""
    canonical_ids = (
        group_near_duplicates(documents, likeness).filter("kept").select("doc_id")
    )
    return (
        documents.join(canonical_ids, "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .select(documents["*"])
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 75% Jaccard similarity on five-word shingles, and flag one per group to keep."""
    return group_near_duplicates(read_corpus(spark, data_dir))
