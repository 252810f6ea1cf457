"""Connected components of similar lines from MinHash buckets, without all-pairs comparison.

Each line is first compared with the representative of each of its buckets: the member with the
largest total bucket size, which among near-duplicates is the one closest to the original. This
connects nearly every bucket, and pairs within a component need no verification. Members outside
their bucket's largest component are unmatched (`is_stray`). If there are few, they are compared
with the whole bucket. Otherwise, a prefix filter pairs only lines that share one of their rarest
shingles, with no false negatives (Xiao et al., "Efficient similarity joins for near duplicate
detection", 2008). The components are therefore identical to those from verifying all pairs per bucket.

Lines in larger buckets appear in many pairs, so they get shingle bitmaps, which prune most
dissimilar pairs at a fraction of the cost of verification.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    bit_xor,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    isnotnull,
    least,
    sort_array,
    struct,
    when,
    xxhash64,
)

from formlearn.llm.components import connected_components, replace_with_roots
from formlearn.llm.line_similarity import LineSimilarity
from formlearn.operators.joins import SizedTable, lookup_join, salted_join

MAX_PAIRWISE_UNMATCHED = 8


class LshBuckets:
    """LSH buckets with at least two lines, built from `node` and `bands` columns."""

    def __init__(self, lines: DataFrame):
        postings = lines.select("node", explode("bands").alias("band"))
        buckets = postings.groupBy("band").agg(
            F.min("node").alias("a"), F.max("node").alias("b"), count("*").alias("size")
        )
        buckets = SizedTable.store(buckets.filter("size > 1")).rows
        # Min and max fully describe a two-line bucket, so only larger ones need a member list.
        large_buckets = SizedTable.store(
            buckets.filter("size > 2").select("band", "size")
        )
        members = SizedTable.store(
            lookup_join(postings, large_buckets, ["band"], "inner")
        ).rows
        scored = members.withColumn(
            "company", F.sum("size").over(Window.partitionBy("node"))
        )
        representatives = scored.groupBy("band").agg(
            expr("max(struct(company, node)).node AS a")
        )
        members = lookup_join(
            members.drop("size"), SizedTable.store(representatives), ["band"]
        )
        self._members = SizedTable.store(members).rows
        pairs = self._members.filter("a <> node").selectExpr("a", "node AS b")
        pairs = pairs.union(buckets.filter("size = 2")["a", "b"])
        self._with_centre = SizedTable.store(pairs.distinct()).rows

    def nodes(self) -> DataFrame:
        """Return the `node` of every line that shares a band with another line."""
        return self._with_centre.selectExpr("explode(array(a, b)) AS node").distinct()

    def components(
        self,
        texts: DataFrame,
        similarity: LineSimilarity,
        max_unmatched: int = MAX_PAIRWISE_UNMATCHED,
    ) -> SizedTable:
        """Return the forest of verified pairs, given `node`, `line` and `bands` for all `nodes`."""
        texts = texts.select("node", "line", "bands")
        members = SizedTable.store(texts.join(self._members, "node", "left_semi")).rows
        bitmaps = SizedTable.store(similarity.bitmaps(members)).rows

        def verify_pairs(pairs: DataFrame, lines: DataFrame) -> DataFrame:
            pairs = _join_pair_lines(
                _filter_by_bitmap(pairs, bitmaps, similarity), lines
            )
            return similarity.verified(
                pairs.filter(arrays_overlap("bands_a", "bands_b"))
            )

        forest = connected_components(verify_pairs(self._with_centre, texts))
        unresolved = self._unsettled(forest)
        if not unresolved.n_rows:
            return forest
        use_prefix_filter = col("n_strays") > max_unmatched
        pairs = _pair_with_unmatched(unresolved.rows.filter(~use_prefix_filter)).union(
            _prefix_filter_pairs(
                unresolved.rows.filter(use_prefix_filter), members, bitmaps, similarity
            )
        )
        # Deduplicate the pairs, keeping an unmatched line as `a`.
        pairs = pairs.groupBy(
            expr("least(a, b) AS low"), expr("greatest(a, b) AS high")
        )
        pairs = pairs.agg(F.min("a").alias("a"), F.max("b").alias("b"))
        pairs = SizedTable.store(pairs["a", "b"]).rows
        return connected_components(
            SizedTable.store(verify_pairs(pairs, members)).rows, forest
        )

    def _unsettled(self, forest: SizedTable) -> SizedTable:
        """Return the non-representative members of buckets where they span multiple components."""
        non_representatives = self._members.filter("a <> node").selectExpr(
            "band", "node", "node AS root"
        )
        non_representatives = replace_with_roots(non_representatives, "root", forest)
        split_buckets = (
            non_representatives.groupBy("band", "root")
            .count()
            .groupBy("band")
            .agg(
                expr("max(struct(count, root)).root AS largest"),
                expr("sum(count) - max(count) AS n_strays"),
            )
            .filter("n_strays > 0")
        )
        members = lookup_join(
            non_representatives, SizedTable.store(split_buckets), ["band"], "inner"
        )
        return SizedTable.store(members.withColumn("is_stray", expr("root <> largest")))


def _filter_by_bitmap(
    pairs: DataFrame, bitmaps: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    is_candidate = similarity.may_be_alike(col("bitmap_a"), col("bitmap_b"))
    return SizedTable.store(
        _join_pair_lines(pairs, bitmaps).filter(is_candidate)["a", "b"]
    ).rows


def _join_pair_lines(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Add both lines' columns using shuffle joins, since `lines` is wide and grows with the corpus.

    Only the join on `a` is salted, so a hot key, such as a large bucket's representative, must be `a`.
    """
    lines_by_side = {
        side: lines.toDF(
            *(side if name == "node" else f"{name}_{side}" for name in lines.columns)
        )
        for side in "ab"
    }
    return salted_join(pairs, lines_by_side["a"], ["a"], "left").join(
        lines_by_side["b"].hint("merge"), "b", "left"
    )


def _pair_with_unmatched(members: DataFrame) -> DataFrame:
    """Pair each member with its bucket's few unmatched lines that are in a different component."""
    unmatched = members.filter("is_stray").groupBy("band")
    unmatched = SizedTable.store(
        unmatched.agg(expr("collect_list(struct(node, root)) AS strays"))
    )
    pairs = lookup_join(members, unmatched, ["band"]).withColumn(
        "stray", explode("strays")
    )
    return pairs.filter("root <> stray.root").selectExpr("stray.node AS a", "node AS b")


def _prefix_filter_pairs(
    members: DataFrame, texts: DataFrame, bitmaps: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Pair unmatched lines with lines from other components that pass the prefix filter.

    With shingles sorted by ascending frequency, the overlap of two lines is bounded by the number
    remaining (`left`) in either from their first shared shingle. Shingles that occur in exactly the
    same lines, such as those of one edited word, collapse into one `token` to avoid duplicate pairs.
    The bitmap filter is applied in the join itself, so few dissimilar pairs reach later stages.
    """
    nodes = members.groupBy("node", "root").agg(bool_or("is_stray").alias("is_stray"))
    lines = lookup_join(texts, SizedTable.store(nodes), ["node"], "inner").drop("bands")
    shingles = explode_outer(similarity.shingle_set("line")).alias("shingle")
    entries = SizedTable.store(lines.hint("rebalance")).rows.select(
        *nodes.columns, shingles
    )
    token = bit_xor(xxhash64("node")).alias("token")
    counts = entries.groupBy("shingle").agg(count("*").alias("count"), token)
    shared_shingles = SizedTable.store(counts.filter("count > 1"))
    entry = when(isnotnull("count"), struct("count", "token"))
    postings = (
        lookup_join(entries, shared_shingles, ["shingle"])
        .groupBy(*nodes.columns)
        .agg(
            count("*").alias("size"),
            sort_array(collect_list(entry), False).alias("shared"),
        )
        .selectExpr(*nodes.columns, "size", "shared.token AS tokens")
        .selectExpr("*", "posexplode(tokens) AS (from_end, token)")
        .filter("NOT token <=> get(tokens, from_end + 1)")
        .selectExpr(*nodes.columns, "size", "from_end + 1 AS left", "token")
    )
    size, remaining = col("size"), col("left")
    prefixes = postings.filter(similarity.reaches(remaining, size)).groupBy(
        *nodes.columns, "size"
    )
    prefixes = prefixes.agg(collect_list(struct("left", "token")).alias("prefix"))
    # Store one row per line, so each bitmap is written and read once rather than once per token.
    prefixes = SizedTable.store(prefixes.join(bitmaps.hint("merge"), "node")).rows
    prefixes = prefixes.selectExpr(*nodes.columns, "size", "bitmap", "inline(prefix)")
    # The smaller line of a pair must share a shingle from an even shorter prefix.
    short_prefixes = prefixes.filter(
        similarity.reaches(remaining, 2 * size - remaining)
    )

    def join_prefixes(smaller: DataFrame, larger: DataFrame) -> DataFrame:
        pairs = smaller.alias("s").join(larger.alias("l").hint("merge"), "token")
        max_overlap = least("s.left", "l.left")
        can_meet_threshold = similarity.reaches(
            max_overlap, expr("s.size + l.size") - max_overlap
        )
        pairs = pairs.filter(
            can_meet_threshold & expr("s.size <= l.size AND s.root <> l.root")
        )
        is_candidate = similarity.may_be_alike(col("s.bitmap"), col("l.bitmap"))
        return pairs.filter(is_candidate).select("s.node", "l.node")

    smaller_unmatched = join_prefixes(short_prefixes.filter("is_stray"), prefixes)
    larger_unmatched = join_prefixes(
        short_prefixes.filter("NOT is_stray"), prefixes.filter("is_stray")
    )
    return smaller_unmatched.toDF("a", "b").unionByName(larger_unmatched.toDF("b", "a"))
