"""MinHash LSH bands and exact Jaccard similarity over the character shingles of lines."""

import random
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_size,
    bit_count,
    ceil,
    col,
    encode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    transform,
    when,
    xxhash64,
    zip_with,
)

from formlearn.llm.columns import let
from formlearn.session import temporary_settings

SHINGLES_PER_BITMAP_WORD = 12

# Hashing this many shingles per exploded row amortises the cost of updating the minima.
_SHINGLES_PER_ROW = 40
# With more products per row, the generated method is too large for the JVM to compile.
_PRODUCTS_PER_ROW = 160
# Expected number of a line's hash values below its ceiling. Affects performance only.
_VALUES_UNDER_CEILING = 14
_CHARACTER_BYTES = 4
# Bitmap words aggregated per group. An extra group costs far more than an extra word.
_BLOCK_WORDS = 8


@dataclass(frozen=True)
class LineSimilarity:
    """Near-duplicate criteria and detection for lines, using only built-in DataFrame functions.

    A pair with similarity s shares a band with probability 1 - (1 - s ** band_rows) ** n_bands. With
    the defaults, that is 99.8% at the threshold and 99.99% at 0.86.

    Attributes:
        threshold: Minimum Jaccard similarity between two lines' shingle sets.
        shingle_chars: Shingle length in code points. A shorter line forms a single shingle.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    n_bands: int = 12
    band_rows: int = 4
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_chars, self.n_bands, self.band_rows) < 1
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], and all sizes must be positive"
            )

    def shingle_set(self, line: Column | str) -> Column:
        """Return the distinct 64-bit hashes of a line's shingles."""
        return array_distinct(self._shingles(line))

    def reaches(self, overlap: Column, union: Column) -> Column:
        """Check whether `overlap / union` meets the threshold, using exact arithmetic."""
        numerator, denominator = Fraction(str(self.threshold)).as_integer_ratio()
        return overlap.cast("long") * denominator >= union.cast("long") * numerator

    def with_bands(self, lines: DataFrame) -> DataFrame:
        """Replace `line` with `bands`, the band hashes of its MinHash signature.

        The other columns must form a unique key. No shuffle is needed if the input is already
        partitioned by a subset of them.
        """
        return self._banded(lines, has_ceiling=False)

    def with_quick_bands(self, lines: DataFrame) -> DataFrame:
        """Compute `bands` on a fast path, leaving null for the few lines that need `with_bands`.

        Finding a minimum is dominated by branch mispredictions on updates, so the search starts
        from a ceiling that few values fall below. Any minimum found below it is exact. Lines
        without one are rare, unless their content is highly repetitive.
        """
        return self._banded(lines, has_ceiling=True)

    def _banded(self, lines: DataFrame, has_ceiling: bool) -> DataFrame:
        keys = lines.drop("line").columns
        bands = range(self.n_bands)
        rows = range(self.band_rows)
        offsets = range(
            max(2, min(_SHINGLES_PER_ROW, _PRODUCTS_PER_ROW // self.band_rows))
        )
        batch_starts = f"explode(sequence(0, last, {len(offsets)})) AS first"
        hashes = (
            f"{self._hash_at(f'least(first + {n}, last)')} AS h{n}" for n in offsets
        )

        # Multiplying by an odd number with wraparound on overflow permutes the hashes.
        # Multipliers are exploded into rows, so all bands share one short loop over a batch's hashes.
        rng = random.Random(self.seed)

        def build_multipliers(band: int) -> str:
            multipliers = (f"{rng.getrandbits(63) | 1}L AS f{row}" for row in rows)
            return f"struct({band} AS band, {', '.join(multipliers)})"

        def build_band_mins(band: int) -> str:
            return ", ".join(
                f"min(m{row}) FILTER (WHERE band = {band})" for row in rows
            )

        ceiling_cols, ceiling_exprs = [], []
        signature = f"array({', '.join(f'xxhash64({band}, {build_band_mins(band)})' for band in bands)})"
        if has_ceiling:
            # The cast saturates at the maximum bigint when the fraction exceeds 1.
            fraction = f"{_VALUES_UNDER_CEILING} / (last + 1)"
            ceiling_sql = (
                f"coalesce(bigint(({fraction} - 0.5) * pow(2, 64)), 0) AS ceiling"
            )
            ceiling_cols, ceiling_exprs = ["ceiling"], [ceiling_sql]
            max_minhash = f"array_max(array({', '.join(map(build_band_mins, bands))}))"
            signature = f"if({max_minhash} < max(ceiling) FILTER (WHERE band = 0), {signature}, NULL)"

        def build_batch_min(row: int) -> str:
            return f"least({', '.join([*ceiling_cols, *(f'h{n} * f{row}' for n in offsets)])}) AS m{row}"

        with temporary_settings(lines.sparkSession, {"spark.sql.ansi.enabled": False}):
            return (
                self._encoded(lines)
                .selectExpr("*", *ceiling_exprs)
                .selectExpr("*", batch_starts)
                .selectExpr(*keys, *ceiling_cols, *hashes)
                .selectExpr(
                    "*", f"inline(array({', '.join(map(build_multipliers, bands))}))"
                )
                .selectExpr(*keys, *ceiling_cols, "band", *map(build_batch_min, rows))
                .groupBy(*keys)
                .agg(expr(f"{signature} AS bands"))
            )

    def bitmaps(self, lines: DataFrame) -> DataFrame:
        """Build a `bitmap` per `node`, with a bit set for each shingle and the shingle count `n`."""
        n_words = f"shiftleft(2, int(log2(last div {SHINGLES_PER_BITMAP_WORD} + 1))) AS n_words"
        # Negative positions are padding rather than shingles; they ensure every block gets a row.
        positions = f"explode(sequence(-1 - int((n_words - 1) / {_BLOCK_WORDS}), last)) AS place"
        word = f"int(if(place < 0, place * {_BLOCK_WORDS}, hash) & n_words - 1) AS word"
        block = expr(f"shiftright(word, {_BLOCK_WORDS.bit_length() - 1}) AS block")
        word_mask = (
            f"shiftleft(bigint(place >= 0), word & {_BLOCK_WORDS - 1}) AS chosen"
        )
        word_flags = (f"shiftright(chosen, {n}) & 1" for n in range(_BLOCK_WORDS))
        words = (f"bit_or(shiftleft({flag}, bit))" for flag in word_flags)
        blocks = (
            self._encoded(lines.select("node", "line").repartition("node"))
            .selectExpr("node", "chars", "last", n_words)
            .selectExpr("*", positions)
            .selectExpr("*", f"{self._hash_at('place')} AS hash")
            .selectExpr("*", word, "int(hash >>> 58) AS bit")
            .selectExpr("*", word_mask)
            .groupBy("node", "last", block)
            .agg(expr(f"array({', '.join(words)}) AS bits"))
        )
        ordered_words = "flatten(sort_array(collect_list(struct(block, bits))).bits)"
        return (
            blocks.groupBy("node", "last")
            .agg(expr(f"{ordered_words} AS bits"))
            .selectExpr("*", n_words)
            .selectExpr(
                "node",
                "struct(last + 1 AS n, slice(bits, 1, n_words) AS words) AS bitmap",
            )
        )

    def may_be_alike(self, left: Column, right: Column) -> Column:
        """Return false only if two bitmaps prove their lines dissimilar. Either may be null.

        Each bit set in only one bitmap implies a shingle present in only one of the lines.
        A bitmap twice the size of the other is first folded by ORing its halves.
        """
        sizes = array_size(left.words), array_size(right.words)
        min_size = least(*sizes)

        def fold_bitmap(words: Column) -> Column:
            halves = F.slice(words, 1, min_size), F.slice(words, min_size + 1, min_size)
            merged = zip_with(*halves, lambda low, high: low.bitwiseOR(high))
            return when(array_size(words) > min_size, merged).otherwise(words)

        folded_bitmaps = fold_bitmap(left.words), fold_bitmap(right.words)
        bit_counts = zip_with(*folded_bitmaps, lambda a, b: bit_count(a.bitwiseXOR(b)))
        hamming_distance = aggregate(bit_counts, lit(0), lambda acc, count: acc + count)
        max_distance = (left.n + right.n) * (
            (1 - self.threshold) / (1 + self.threshold)
        )
        is_comparable = sizes[0] + sizes[1] <= 3 * min_size
        return when(is_comparable, hamming_distance <= ceil(max_distance)).otherwise(
            True
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs (`a`, `b`) whose `line_a` and `line_b` meet the Jaccard threshold."""
        shingle_cols = (
            self._shingles(f"line_{side}").alias(f"all_{side}") for side in "ab"
        )
        # A generator prevents filter pushdown, which would compute the shingles twice.
        union_size = "explode(array(size(array_union(all_a, all_b)))) AS either"
        with_union_size = pairs.select("a", "b", *shingle_cols).selectExpr(
            "*", union_size
        )

        def meets_threshold(total_size: str) -> Column:
            return self.reaches(expr(f"{total_size} - either"), col("either"))

        # Counting duplicates gives an upper bound on the overlap, which prunes most dissimilar pairs.
        passes_upper_bound = meets_threshold("size(all_a) + size(all_b)")
        passes_exact_check = meets_threshold(
            "size(array_distinct(all_a)) + size(array_distinct(all_b))"
        )
        return with_union_size.filter(passes_upper_bound & passes_exact_check)["a", "b"]

    def _shingles(self, line: Column | str) -> Column:
        """Return the 64-bit hashes of a line's shingles, including duplicates."""
        width = self.shingle_chars * _CHARACTER_BYTES

        def hash_shingles(chars: Column) -> Column:
            last_start = greatest(F.length(chars) - width + 1, lit(1))
            starts = sequence(lit(1), last_start, lit(_CHARACTER_BYTES))
            return transform(
                starts, lambda start: xxhash64(chars.substr(start, lit(width)))
            )

        return let(encode(line, "UTF-32"), hash_shingles)

    def _encoded(self, lines: DataFrame) -> DataFrame:
        """Add `chars` (UTF-32, for constant-time indexing) and `last`, the last shingle's position."""
        length = f"int(length(chars) / {_CHARACTER_BYTES})"
        last_start = f"greatest({length} - {self.shingle_chars}, 0) AS last"
        return lines.selectExpr("*", "encode(line, 'UTF-32') AS chars").selectExpr(
            "*", last_start
        )

    def _hash_at(self, position: str) -> str:
        width = self.shingle_chars * _CHARACTER_BYTES
        return (
            f"xxhash64(substring(chars, {_CHARACTER_BYTES} * {position} + 1, {width}))"
        )
