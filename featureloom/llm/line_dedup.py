"""Remove exact and near-duplicate lines across a corpus, using only DataFrame operations.

1. Exact duplicates are aggregated into one row with a count, so they add no downstream cost.
2. Each distinct line gets a MinHash signature over its character shingles, split into LSH bands. Lines
   that match in a band share a bucket.
3. Lines in a bucket are connected by an edge if their exact Jaccard similarity meets the threshold.
4. Union-find computes the connected components, and the first line of each component is retained.

Step 3 produces the same components as an all-pairs comparison within each bucket, without materialising
all pairs. Members are first compared with the bucket's pivot (its most frequent line), which merges most
of them. After that, only pairs from different components need checking. These are compared in tiles of
bounded size, where a parity sketch prunes pairs that provably cannot meet the threshold.
"""

from __future__ import annotations

import json
import random
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.functions.evaluation import bind_once, build_struct, evaluate_once
from featureloom.llm.corpus import pack_documents, prepare_documents, unpack_documents
from featureloom.llm.joins import lookup, assign_tiles
from featureloom.llm.staging import stage
from featureloom.llm.text import has_word
from featureloom.llm.union_find import find, union_find
from featureloom.operators.skew import HotKeys, salted_lookup_join
from featureloom.sources.files import Location
from featureloom.sources.scratch import temporary_dir

_CHARACTER_BYTES = 4
_DENSIFICATION_ROUNDS = 6
_SKETCH_WORDS = 32
_SKETCH_COLUMNS = [f"sketch{word}" for word in range(_SKETCH_WORDS)]
_TILE_SIDE = 512
_LOW_32_BITS = (1 << 32) - 1


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and MinHash LSH parameters for near-duplicate line detection.

    Attributes:
        threshold: The minimum Jaccard similarity between the shingle sets of two duplicate lines.
        shingle_chars: Code points per shingle. A shorter line is treated as a single shingle.
        bands: The number of LSH bands in a signature.
        band_rows: The number of MinHash values per band.
        seed: The seed for the hash functions.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 10
    band_rows: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_chars, self.bands, self.band_rows) < 1
        ):
            raise ValueError(f"invalid line similarity: {self}")

    def recall(self, similarity: float) -> float:
        """Return the probability that two lines with this similarity share a bucket (by default 0.995 at the threshold)."""
        return 1 - (1 - similarity**self.band_rows) ** self.bands

    def starts(self, encoded_line: Column) -> Column:
        """Return the 1-based byte offset of each shingle in the fixed-width ``encoded_line``."""
        last_start = (
            F.octet_length(encoded_line) - _CHARACTER_BYTES * self.shingle_chars + 1
        )
        return F.sequence(
            F.lit(1), F.greatest(last_start, F.lit(1)), F.lit(_CHARACTER_BYTES)
        )

    def shingle(self, encoded_line: Column, start: Column) -> Column:
        """Return the 64-bit hash of the shingle at ``start``."""
        return F.xxhash64(
            F.lit(self.seed),
            F.substring(encoded_line, start, _CHARACTER_BYTES * self.shingle_chars),
        )

    def shingles(self, line: Column) -> Column:
        """Return the shingle hashes of a line, including duplicates."""
        return bind_once(
            _encode_fixed_width(line),
            lambda encoded: F.transform(
                self.starts(encoded), lambda start: self.shingle(encoded, start)
            ),
        )

    def shingle_set(self, line: Column) -> Column:
        """Return the distinct shingle hashes of a line."""
        return F.array_distinct(self.shingles(line))

    def is_reached(self, intersection_size: Column, union_size: Column) -> Column:
        """Return whether two sets meet the Jaccard threshold, given their intersection and union sizes."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return (
            intersection_size.cast("long") * ratio.denominator
            >= union_size.cast("long") * ratio.numerator
        )

    def allows(self, symmetric_diff_size: Column, total: Column) -> Column:
        """Return whether two sets meet the Jaccard threshold, given their symmetric difference size and ``total`` size."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        max_scaled_diff = total.cast("long") * (ratio.denominator - ratio.numerator)
        return (
            symmetric_diff_size.cast("long") * (ratio.denominator + ratio.numerator)
            <= max_scaled_diff
        )


def _encode_fixed_width(line: Column) -> Column:
    """Encode the line as fixed-width UTF-32. With UTF-8, every substring would scan from the start of the line."""
    return F.encode(line, "UTF-32")


def _distinct_lines(docs: DataFrame) -> DataFrame:
    lines = docs.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    line_counts = lines.filter(has_word(F.col("line"))).groupBy("line")
    line_counts = line_counts.agg(
        F.count("*").alias("copies"),
        F.min(F.struct("doc_id", "line_no")).alias("first"),
    )
    return line_counts.withColumn("line_id", F.monotonically_increasing_id())


def _minhash_signatures(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return ``line_id``, ``copies`` and the LSH ``bucket``, with one row per line and band.

    Uses one-permutation MinHash (Li et al., 2012): each shingle is hashed once into one bin, and each bin
    keeps its minimum. Empty bins are densified by probing other bins in a fixed, per-bin random order
    (Shrivastava, 2017).
    """
    encoded_line = F.col("characters")
    n_bins = similarity.bands * similarity.band_rows
    encoded_df = lines.select(
        "line_id",
        "copies",
        evaluate_once(_encode_fixed_width(F.col("line"))).alias("characters"),
    )
    encoded_df = encoded_df.withColumn(
        "start", F.explode_outer(similarity.starts(encoded_line))
    )
    hashed_df = encoded_df.select(
        "line_id",
        "copies",
        similarity.shingle(encoded_line, F.col("start")).alias("shingle"),
    )
    binned_df = hashed_df.selectExpr(
        "line_id",
        "copies",
        f"(shingle >>> 32) * {n_bins} >> 32 AS bin",
        f"shingle & {_LOW_32_BITS} AS rank",
    )
    bin_cols = [f"bin{bin_index}" for bin_index in range(n_bins)]
    min_exprs = (
        F.expr(f"min(rank) FILTER (WHERE bin = {bin_index}) AS {name}")
        for bin_index, name in enumerate(bin_cols)
    )
    signatures_df = binned_df.groupBy("line_id", "copies").agg(*min_exprs)

    rng = random.Random(similarity.seed)
    band_rows = similarity.band_rows
    probe_orders = [
        [bin_index, *rng.choices(range(n_bins), k=_DENSIFICATION_ROUNDS), n_bins]
        for bin_index in range(n_bins)
    ]
    bands_json = json.dumps(
        [
            probe_orders[start : start + band_rows]
            for start in range(0, n_bins, band_rows)
        ]
    )
    # Explode the bands: computing them all in one expression would generate a method too large for the JVM to compile.
    banded_df = signatures_df.select(
        "line_id",
        "copies",
        evaluate_once(F.array(*bin_cols, F.array_min(F.array(*bin_cols)))).alias(
            "minima"
        ),
    )
    banded_df = banded_df.withColumn(
        "band",
        F.explode_outer(F.from_json(F.lit(bands_json), "array<array<array<int>>>")),
    )
    probe_exprs = [
        [f"minima[band[{row}][{probe}]]" for probe in range(_DENSIFICATION_ROUNDS + 2)]
        for row in range(band_rows)
    ]
    densified_sql = ", ".join(
        f"coalesce({', '.join(row_exprs)})" for row_exprs in probe_exprs
    )
    return banded_df.selectExpr(
        "line_id", "copies", f"xxhash64(band[0][0], {densified_sql}) AS bucket"
    )


def _bucket_members(signatures_df: DataFrame, work_dir: Location) -> DataFrame:
    """Return ``bucket`` and ``line_id`` for buckets with multiple lines, along with the bucket's ``size`` and ``pivot``."""
    # Nearly all buckets are singletons, so filter them out by count before selecting pivots.
    shared_buckets_df = stage(
        signatures_df.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter("size > 1"),
        work_dir,
    )
    members_df = stage(
        lookup(signatures_df, shared_buckets_df.select("bucket"), ["bucket"], "semi"),
        work_dir,
    )
    # Break ties by hash, consistently across bands, so that the bands produce the same candidate pairs.
    pivot_score = (
        F.col("copies")
        + F.pmod(F.xxhash64("line_id"), F.lit(_LOW_32_BITS)) / _LOW_32_BITS
    )
    buckets_df = members_df.groupBy("bucket").agg(
        F.count("*").alias("size"), F.max_by("line_id", pivot_score).alias("pivot")
    )
    hot_keys = HotKeys.from_counts(shared_buckets_df, ["bucket"], "size")
    return salted_lookup_join(
        members_df.drop("copies"), buckets_df, ["bucket"], "inner", hot_keys
    )


def _verify_pairs(
    pairs_df: DataFrame, lines: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Filter the staged line id pairs (``one``, ``other``) to those whose exact Jaccard similarity meets the threshold."""
    joined_df = pairs_df
    for side in ("one", "other"):
        text_df = lines.select(
            F.col("line_id").alias(side), F.col("line").alias(f"{side}_line")
        )
        joined_df = salted_lookup_join(
            joined_df, text_df, [side], "inner", HotKeys.measure(pairs_df, [side])
        )
    shingle_arrays = build_struct(
        {side: similarity.shingles(F.col(f"{side}_line")) for side in ("one", "other")}
    )
    intersection_size, union_size = (
        F.size(set_op("sets.one", "sets.other"))
        for set_op in (F.array_intersect, F.array_union)
    )
    # The union size gives an upper bound on the intersection, so most dissimilar pairs are rejected without computing both.
    sized_df = joined_df.withColumn("sets", evaluate_once(shingle_arrays)).withColumn(
        "united", evaluate_once(union_size)
    )
    max_intersection_size = F.expr("size(sets.one) + size(sets.other) - united")
    passes_bound, meets_threshold = (
        similarity.is_reached(size, F.col("united"))
        for size in (max_intersection_size, intersection_size)
    )
    return sized_df.filter(passes_bound & meets_threshold).select("one", "other")


def _parity_sketches(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return ``line_id``, the distinct ``shingles`` count, and the 64-bit words of a sketch where each shingle flips one bit.

    Shared shingles cancel under XOR, so the Hamming distance between two sketches is a lower bound on the
    size of the symmetric difference of their shingle sets.
    """
    # Build the set in a separate projection: inside the generator it would be evaluated without codegen.
    shingle_sets_df = lines.select(
        "line_id", similarity.shingle_set(F.col("line")).alias("shingles")
    )
    shingles_df = shingle_sets_df.select(
        "line_id", F.explode_outer("shingles").alias("shingle")
    )
    bits_df = shingles_df.selectExpr(
        "line_id",
        f"pmod(shingle >> 6, {_SKETCH_WORDS}) AS word",
        "shiftleft(1L, int(shingle & 63)) AS bit",
    )
    sketch_exprs = (
        F.expr(f"bit_xor(if(word = {word}, bit, 0L)) AS {name}")
        for word, name in enumerate(_SKETCH_COLUMNS)
    )
    return bits_df.groupBy("line_id").agg(F.count("*").alias("shingles"), *sketch_exprs)


def _unresolved_members(
    members_df: DataFrame, roots_df: DataFrame, work_dir: Location
) -> DataFrame:
    """Return the non-pivot members of buckets where those members still span multiple components.

    Adds each member's ``root``, the root of the bucket's largest component (``main``), the bucket's number
    of non-pivot members (``size``), and how many of those are outside the largest component (``strays``).
    """
    non_pivot_df = members_df.filter("size > 2 AND line_id != pivot").select(
        "bucket", "line_id"
    )
    with_roots_df = find(non_pivot_df, roots_df, "line_id", "root")
    bucket_stats_df = (
        with_roots_df.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            (F.sum("count") - F.max("count")).alias("strays"),
            F.max_by("root", "count").alias("main"),
        )
    )
    return lookup(
        with_roots_df, stage(bucket_stats_df.filter("strays > 0"), work_dir), ["bucket"]
    )


def _candidate_pairs(
    unresolved_df: DataFrame, sketches_df: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the pairs that share a bucket, belong to different components and pass the parity sketch filter."""
    with_sketches_df = unresolved_df.join(sketches_df, "line_id")

    def build_join_side(df: DataFrame, alias: str, is_left: bool) -> DataFrame:
        tile = assign_tiles(
            F.col("line_id"), F.lit(is_left), F.col("strays"), F.col("size"), _TILE_SIDE
        )
        # Use non-null scalar columns: null and array bounds checks would make the comparison too large for the JVM to compile.
        columns = (
            "line_id",
            "root",
            "main",
            "shingles",
            *(F.coalesce(name, F.lit(0)).alias(name) for name in _SKETCH_COLUMNS),
        )
        return df.select("bucket", tile.alias("tile"), *columns).alias(alias)

    left_df = build_join_side(with_sketches_df.filter("root != main"), "one", True)
    right_df = build_join_side(with_sketches_df, "other", False)
    same_tile = F.expr("one.bucket = other.bucket AND one.tile = other.tile")
    is_cross_component = F.expr("other.root = other.main OR other.root < one.root")
    hamming_distance = F.expr(
        " + ".join(f"bit_count(one.{name} ^ other.{name})" for name in _SKETCH_COLUMNS)
    )
    candidates_df = left_df.join(
        right_df,
        same_tile
        & is_cross_component
        & similarity.allows(hamming_distance, F.expr("one.shingles + other.shingles")),
    )
    id_cols = ("one.line_id", "other.line_id")
    return candidates_df.select(
        F.least(*id_cols).alias("one"), F.greatest(*id_cols).alias("other")
    ).distinct()


def _find_line_components(
    lines: DataFrame, similarity: LineSimilarity, work_dir: Location
) -> DataFrame:
    """Return ``node`` and ``root`` for each id in the distinct ``lines`` that is connected to a smaller id."""
    with temporary_dir(lines.sparkSession, "signatures") as signatures_dir:
        members_df = stage(
            _bucket_members(
                stage(_minhash_signatures(lines, similarity), signatures_dir),
                signatures_dir,
            ),
            work_dir,
        )
    candidate_ids_df = stage(members_df.select("line_id").distinct(), work_dir)
    candidate_lines_df = stage(
        lookup(lines.select("line_id", "line"), candidate_ids_df, ["line_id"], "semi"),
        work_dir,
    )

    pivot_pairs_df = stage(
        members_df.filter("line_id != pivot")
        .selectExpr("line_id AS one", "pivot AS other")
        .distinct(),
        work_dir,
    )
    roots_df = union_find(
        _verify_pairs(pivot_pairs_df, candidate_lines_df, similarity), work_dir
    )

    unresolved_df = stage(_unresolved_members(members_df, roots_df, work_dir), work_dir)
    sketches_df = stage(
        _parity_sketches(
            candidate_lines_df.join(unresolved_df, "line_id", "semi"), similarity
        ),
        work_dir,
    )
    pairs_df = stage(_candidate_pairs(unresolved_df, sketches_df, similarity), work_dir)
    return union_find(
        roots_df.union(_verify_pairs(pairs_df, candidate_lines_df, similarity)),
        work_dir,
    )


def find_retained_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return the ``doc_id`` and 0-based ``line_no`` of each component's first line, and the component size as ``lines``.

    Text is split on line feeds and compared without normalisation. Blank lines belong to no component. The
    first line is the one with the smallest ``doc_id``, then the smallest ``line_no``.
    """
    with temporary_dir(docs.sparkSession, "line-dedup") as work_dir:
        lines = stage(_distinct_lines(prepare_documents(docs)), work_dir)
        roots_df = _find_line_components(lines, similarity, work_dir)
        line_counts_df = lines.selectExpr("line_id", "first", "copies AS lines")
        linked_df = stage(
            roots_df.selectExpr(
                "explode(array(node, root)) AS line_id", "root"
            ).distinct(),
            work_dir,
        )
        # Nearly every line is a singleton component and can skip the aggregation.
        n_linked = linked_df.count()
        singletons_df, clustered_df = (
            lookup(line_counts_df, linked_df, ["line_id"], how, max_rows=n_linked)
            for how in ("anti", "inner")
        )
        merged_df = clustered_df.groupBy("root").agg(
            F.min("first").alias("first"), F.sum("lines").alias("lines")
        )
        components_df = singletons_df.drop("line_id").unionByName(
            merged_df.drop("root")
        )
        return stage(components_df.select("first.doc_id", "first.line_no", "lines"))


def dedup_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    *,
    removed_column: str | None = None,
) -> DataFrame:
    """Remove duplicate lines from ``text``, keeping blank lines and those from :func:`find_retained_lines`.

    All columns are preserved, and duplicates within a single document are also removed. A document whose
    lines are all removed is kept with an empty text, and a null text stays null. If given, ``removed_column``
    is added or replaced with the removed line numbers. See :mod:`featureloom.llm` for how null and duplicate
    ids and empty tables are handled.
    """
    retained_df = (
        find_retained_lines(docs, similarity)
        .groupBy("doc_id")
        .agg(F.collect_list("line_no").alias("survivors"))
    )

    def rewrite_text(lines: Column) -> Column:
        def drop_lines(removed_line_nos: Column) -> Column:
            retained_line_nos = F.array_except(
                F.transform(lines, lambda _, line_no: line_no), removed_line_nos
            )
            text = F.array_join(
                F.transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
            )
            return build_struct(
                {"text": text, "removed": F.coalesce(removed_line_nos, F.array())}
            )

        non_blank_line_nos = F.array_compact(
            F.transform(lines, lambda line, line_no: F.when(has_word(line), line_no))
        )
        return bind_once(
            F.array_except(non_blank_line_nos, F.coalesce("survivors", F.array())),
            drop_lines,
        )

    joined_df = (
        pack_documents(docs)
        .join(retained_df, "doc_id", "left")
        .withColumn("new", bind_once(F.split("doc.text", "\n"), rewrite_text))
    )
    extra_cols = {removed_column: F.col("new.removed")} if removed_column else {}
    return unpack_documents(joined_df, {"text": F.col("new.text")} | extra_cols)
