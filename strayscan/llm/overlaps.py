"""Compute the thresholded sparse product A·Aᵀ of a document by n-gram incidence matrix.

Each entry of the product is the overlap of two documents, which are linked if it reaches a
threshold determined by their sizes. Columns are split into two classes so that a passage shared by
many documents is never expanded into all of its pairs.

- Sparse columns have few entries each. They are multiplied in blocks, one per shuffle partition,
  and each block pre-aggregates its overlap counts before the shuffle.
- Dense columns are multiplied only for candidate pairs that can still reach the threshold: those
  from the sparse product, and those that would link on dense columns alone. The latter must share
  one of their rarest dense columns (prefix filtering; Bayardo et al., 2007). Each such column is
  binned by row size, and a row is multiplied, in tiles, only with bins of a compatible size.

When only connected components are needed, pairs within a known component are skipped. To seed the
components, every mostly dense row is first compared with two pivot rows from its columns. Rows that
remain unconnected are compared with progressively larger samples of their bins and stop at their
first link, so a huge group of near duplicates is connected at linear cost. Any rows still left are
compared with their full bins, so no link is missed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from strayscan.llm.components import find_connected_components
from strayscan.llm.frames import broadcast_or_salted_join, salted_join
from strayscan.sources.scratch import ScratchTables

# Performance tuning only; these do not affect the result.
MAX_SPARSE_ENTRIES = 16
TILE_ROWS = 1024
INITIAL_SAMPLE_SIZE = 4
SAMPLE_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class JaccardThreshold:
    """The minimum Jaccard similarity for a link, in percent."""

    percent: int

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError(f"percent must lie in (0, 100], not {self.percent}")

    def reached(self, overlap: Column, left: str = "a", right: str = "b") -> Column:
        """Check whether `overlap` meets the threshold for two row structs with a `size` field."""
        total_size = col(f"{left}.size") + col(f"{right}.size")
        return (100 + self.percent) * overlap.cast(
            "bigint"
        ) >= self.percent * total_size

    def least_overlap(self, size: str) -> Column:
        """Return the minimum overlap a row of this size needs to link with any other row."""
        return expr(f"({self.percent} * {size} + 99) div 100")


@dataclass(frozen=True, eq=False)
class _Bins:
    """Prefix entries grouped by `bin`, a (matrix column, row size) pair.

    `members` lists each `row` and its `rest` count under its own bin, and `probes` lists them under
    the bins that may contain a match. `sizes` has `n_members`, `n_probes` and the id of the `best`
    member for each probed bin. All three depend on the scratch tables in `stored`.
    """

    members: DataFrame
    probes: DataFrame
    sizes: DataFrame
    stored: tuple[DataFrame, ...]

    def worth_a_draw(self, sample_size: int, few_pairs: int) -> bool:
        """Check whether the full pair count exceeds `few_pairs` and twice the sampled count."""
        n_total, n_sampled = (
            F.sum(col("n_probes") * _sample_size(limit))
            for limit in (None, sample_size)
        )
        return bool(
            self.sizes.agg((n_total > few_pairs) & (n_total > 2 * n_sampled)).first()[0]
        )


def _sample_size(limit: int | None) -> Column:
    return col("n_members") if limit is None else least("n_members", lit(limit))


def _row_struct() -> Column:
    n_dense = coalesce("n_dense", lit(0))
    group = coalesce("root", "doc_id")
    return struct(
        "doc_id", "size", n_dense.alias("n_dense"), group.alias("group")
    ).alias("row")


class OverlapProduct:
    """The product of a materialized (`doc_id`, `size`, `shingle`) matrix and its transpose.

    Internally, the two rows of a pair are represented by the structs `a` and `b`.
    """

    def __init__(
        self, entries: DataFrame, threshold: JaccardThreshold, scratch: ScratchTables
    ):
        self._threshold = threshold
        self._scratch = scratch
        doc_freqs = entries.groupBy("shingle").agg(F.count("*").alias("n_rows"))
        dense_columns = scratch.store(
            doc_freqs.filter(doc_freqs.n_rows > MAX_SPARSE_ENTRIES)
        )
        rarest_first = sort_array(collect_list(struct("n_rows", "shingle"))).shingle
        self._n_dense_columns = dense_columns.count()
        by_row = self._by_column(entries, dense_columns).groupBy("doc_id", "size")
        self._dense_parts = scratch.store(
            by_row.agg(rarest_first.alias("dense"), F.count("*").alias("n_dense"))
        )
        self._n_dense_rows = self._dense_parts.count()
        self._sparse_entries = self._by_column(entries, dense_columns, "anti")

    def links(self) -> DataFrame:
        """Return all linked pairs as `doc_id`, the larger `other_id` and `jaccard` similarity."""
        empty_components = self._dense_parts.selectExpr(
            "doc_id AS node", "doc_id AS root"
        ).limit(0)
        links = self._completed(
            self._hopeful_pairs(empty_components, self._bins(empty_components))
        )
        jaccard = "overlap / (a.size + b.size - overlap) AS jaccard"
        return links.selectExpr("b.doc_id", "a.doc_id AS other_id", jaccard)

    def components(self) -> DataFrame:
        """Return `find_connected_components` of all links, computing only the links needed."""
        id_cols = ("a.doc_id", "b.doc_id")
        is_match = self._threshold.reached(col("overlap"))
        seed_edges = (
            self._completed(self._pivot_pairs()).select(*id_cols).toDF("node", "root")
        )
        components = find_connected_components(seed_edges, self._scratch)
        bins = self._bins(components)
        sample_size = INITIAL_SAMPLE_SIZE
        while bins.worth_a_draw(
            sample_size, few_pairs=INITIAL_SAMPLE_SIZE * self._n_dense_rows
        ):
            sampled_pairs = self._scratch.store(
                self._dense_pairs(bins, sample_size).distinct()
            )
            edges = components.union(self._completed(sampled_pairs).select(*id_cols))
            previous = components
            components = find_connected_components(edges, self._scratch)
            self._scratch.release(previous, sampled_pairs, *bins.stored)
            bins = self._bins(components)
            sample_size = sample_size * SAMPLE_GROWTH_FACTOR
        candidates = self._hopeful_pairs(components, bins)
        links = candidates.filter(is_match).union(
            self._completed(candidates.filter(~is_match))
        )
        return find_connected_components(
            components.union(links.select(*id_cols)), self._scratch
        )

    def _by_column(
        self, entries: DataFrame, lookup: DataFrame, how: str = "inner", weight: int = 1
    ) -> DataFrame:
        """Join entries on `shingle` to a lookup table with at most one row per dense column."""
        return broadcast_or_salted_join(
            entries, lookup, "shingle", how, weight, self._n_dense_columns
        )

    def _by_row(self, entries: DataFrame, lookup: DataFrame) -> DataFrame:
        """Left join a lookup table with at most one row per document that has dense entries."""
        return broadcast_or_salted_join(
            entries, lookup, "doc_id", "left", max_rows=self._n_dense_rows
        )

    def _hopeful_pairs(self, components: DataFrame, bins: _Bins) -> DataFrame:
        """Return candidate pairs that can reach the threshold, with their sparse-column `overlap`.

        Skips pairs already connected in `components`, whose rows must all have dense entries.
        """
        roots = components.withColumnRenamed("node", "doc_id")
        metadata = self._by_row(self._dense_parts.select("doc_id", "n_dense"), roots)
        sparse = self._by_row(self._sparse_entries, metadata).select(
            "shingle", _row_struct()
        )
        terms = self._sparse_terms(sparse).union(self._dense_pairs(bins))
        pairs = terms.groupBy("a", "b").agg(F.sum("overlap").alias("overlap"))
        max_overlap = col("overlap") + least("a.n_dense", "b.n_dense")
        return self._scratch.store(pairs.filter(self._threshold.reached(max_overlap)))

    def _sparse_terms(self, entries: DataFrame) -> DataFrame:
        """Compute the outer products of the sparse columns, once per distinct column."""
        columns = entries.groupBy("shingle").agg(
            sort_array(collect_list("row")).alias("rows")
        )
        multi_group_columns = columns.filter(
            "array_min(rows.group) < array_max(rows.group)"
        )
        weighted = multi_group_columns.groupBy("rows").agg(
            F.count("*").alias("overlap")
        )
        exploded = weighted.select("*", posexplode("rows").alias("index", "a"))
        pairs = exploded.selectExpr(
            "a", "explode(slice(rows, 1, index)) AS b", "overlap"
        )
        return pairs.filter(self._may_link("a.size", "b.size"))

    def _leading_entries(self) -> DataFrame:
        """Return each row's prefix: the dense entries that can be a linked pair's first match.

        `rest` is the number of dense entries from that position onward.
        """
        prefix_len = greatest(
            col("n_dense") - self._threshold.least_overlap("size") + 1, lit(0)
        )
        prefix = posexplode(F.slice("dense", 1, prefix_len.cast("int"))).alias(
            "index", "shingle"
        )
        entries = self._dense_parts.select("doc_id", "size", "n_dense", prefix)
        return entries.withColumn("rest", expr("n_dense - index"))

    def _pivot_pairs(self) -> DataFrame:
        """Pair each row with up to two pivot rows from its columns.

        One pivot has the fewest sparse entries, and the other is chosen pseudo-randomly by hash.
        """
        rows = self._leading_entries().selectExpr(
            "shingle", "struct(doc_id, size, n_dense) AS a"
        )
        scores = "a.size - a.n_dense", "xxhash64(a.doc_id)"
        pivot_aggs = [
            expr(f"min(struct({score} AS score, a AS b))") for score in scores
        ]
        pivots = rows.groupBy("shingle").agg(array(*pivot_aggs).alias("pivots"))
        candidates = self._by_column(rows, pivots, weight=4)
        candidates = candidates.select("a", posexplode("pivots").alias("kind", "offer"))
        can_match = self._threshold.reached(
            least("a.n_dense", "offer.b.n_dense"), "a", "offer.b"
        )
        pairs = (
            candidates.filter(can_match)
            .groupBy("a", "kind")
            .agg(F.min("offer").b.alias("b"))
        )
        return self._scratch.store(
            pairs.filter("a != b").selectExpr("a", "b", "0L AS overlap")
        )

    def _bins(self, components: DataFrame) -> _Bins:
        """Find the bins where a prefix entry could link two different `components`.

        In each column, only rows outside the largest group are used as probes.
        """
        prefixes = self._by_row(
            self._leading_entries(), components.withColumnRenamed("node", "doc_id")
        )
        prefixes = prefixes.select("shingle", "rest", _row_struct())
        group_counts = prefixes.groupBy("shingle", "row.group").count()
        columns = group_counts.groupBy("shingle").agg(
            F.max(struct("count", "group")).group.alias("largest"),
            F.count("*").alias("n_groups"),
        )
        multi_group_columns = columns.filter("n_groups > 1").drop("n_groups")
        entries = self._scratch.store(self._by_column(prefixes, multi_group_columns))
        members = entries.selectExpr("struct(shingle, row.size) AS bin", "row", "rest")
        bin_stats = self._scratch.store(
            members.groupBy("bin").agg(
                expr("count(*) AS n_members"),
                expr("max(rest) AS most"),
                expr("max_by(row.doc_id, rest) AS best"),
                expr(
                    "IF(min(row.group) = max(row.group), min(row.group), NULL) AS only_group"
                ),
            )
        )
        candidate_bins = bin_stats.withColumn("shingle", col("bin.shingle"))
        probes = broadcast_or_salted_join(
            entries.filter("row.group != largest"), candidate_bins, "shingle", weight=2
        )
        can_match = self._threshold.reached(least("rest", "most"), "row", "bin")
        probes = probes.filter(can_match & expr("NOT (only_group <=> row.group)"))
        sizes = self._scratch.store(
            probes.groupBy("bin", "n_members", "best").agg(
                F.count("*").alias("n_probes")
            )
        )
        return _Bins(
            members, probes.select(*members.columns), sizes, (entries, bin_stats, sizes)
        )

    def _dense_pairs(self, bins: _Bins, sample_size: int | None = None) -> DataFrame:
        """Return cross-group pairs that share a prefix entry and have enough entries left to link.

        If `sample_size` is set, use only each bin's best member and about that many others.
        """
        probes = broadcast_or_salted_join(bins.probes, bins.sizes, "bin", weight=2)
        members = broadcast_or_salted_join(bins.members, bins.sizes, "bin", weight=2)
        if sample_size is not None:
            bucket = pmod(
                xxhash64("row.doc_id", "bin", lit(sample_size)), col("n_members")
            )
            members = members.filter((bucket < sample_size) | expr("row.doc_id = best"))
        n_rows = {"down": col("n_probes"), "across": _sample_size(sample_size)}
        n_tiles = {axis: ceil(count / TILE_ROWS) for axis, count in n_rows.items()}

        def assign_tiles(
            df: DataFrame, hash_axis: str, replica_axis: str, side: str
        ) -> DataFrame:
            return df.select(
                "bin",
                pmod(xxhash64("row.doc_id"), n_tiles[hash_axis]).alias(hash_axis),
                explode(sequence(lit(0), n_tiles[replica_axis] - 1)).alias(
                    replica_axis
                ),
                col("row").alias(side),
                col("rest").alias(f"rest_{side}"),
            )

        tiled_probes = assign_tiles(probes, "down", "across", "a")
        pairs = tiled_probes.join(
            assign_tiles(members, "across", "down", "b"), ["bin", "down", "across"]
        )
        pairs = pairs.filter(self._may_link("rest_a", "rest_b"))
        return pairs.selectExpr(
            "greatest(a, b) AS a", "least(a, b) AS b", "0L AS overlap"
        )

    def _may_link(self, *upper_bounds: str) -> Column:
        """Check that a pair spans two groups and its tightest overlap bound meets the threshold."""
        return expr("a.group != b.group") & self._threshold.reached(
            least(*upper_bounds)
        )

    def _completed(self, pairs: DataFrame) -> DataFrame:
        """Add the dense-column overlap to `overlap` and keep the pairs that meet the threshold."""
        joined = pairs
        for side in "ab":
            dense_parts = self._dense_parts.selectExpr(
                "doc_id", f"dense AS dense_{side}"
            )
            join_key = col(f"{side}.doc_id")
            joined = joined.withColumn("doc_id", join_key)
            joined = salted_join(
                joined, dense_parts, "doc_id", "left", keys=pairs.select(join_key)
            )
        dense_overlap = "coalesce(array_size(array_intersect(dense_a, dense_b)), 0)"
        totals = joined.selectExpr("a", "b", f"overlap + {dense_overlap} AS overlap")
        return totals.filter(self._threshold.reached(col("overlap")))
