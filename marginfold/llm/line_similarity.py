"""DataFrame expressions for line similarity: normalization, MinHash LSH and edit distance."""

from __future__ import annotations

import operator
import random
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginfold.runtime import unchecked_arithmetic

# The n-gram size starts at 2 and increases by 1 at each of these line lengths. Short n-grams are more robust to edits,
# but long lines share them by chance.
GRAM_SIZE_THRESHOLDS = (16, 64, 192, 576, 1728, 5184)
CHAR_BYTES = 4
GRAMS_PER_CHUNK = 128
# Looking up and updating a line's aggregation buffer costs far more than hashing, so each row batches several hashes.
HASH_COLUMNS = [f"hash_{i}" for i in range(8)]
GRAM_ZONE_COLUMNS = [f"gram_zone_{i}" for i in range(len(HASH_COLUMNS))]

GRID_SIDE = 8
N_MINHASHES = GRID_SIDE * GRID_SIDE
HASH_MULTIPLIERS = [
    2 * k + 1 for k in random.Random(0).sample(range(1 << 28, 1 << 30), N_MINHASHES)
]
# Each LSH band takes four MinHash values along a straight line through the grid, so any two bands share at most one.
MINHASHES_PER_BAND = 4
BAND_SLOPES = 3
LSH_BANDS = [
    [
        GRID_SIDE * (row + step) + (column + slope * step) % GRID_SIDE
        for step in range(MINHASHES_PER_BAND)
    ]
    for slope in range(BAND_SLOPES)
    for row in range(0, GRID_SIDE, MINHASHES_PER_BAND)
    for column in range(GRID_SIDE)
]

# MinHash values are bit-packed into 64-bit words. Each lane holds a value in its high bits and the zone of its n-gram
# in its low bits.
LANE_BITS = 16
LANES_PER_WORD = 64 // LANE_BITS
LANE_LSB_MASK = sum(1 << bit for bit in range(0, 64, LANE_BITS))
PACKED_COLUMNS = [f"packed_{i}" for i in range(N_MINHASHES // LANES_PER_WORD)]

# A sketch stores one hex digit per MinHash value. About 40 digits still match after replacing 20% of a line's words.
DIGIT_BITS = 4
DIGITS_PER_WORD = 64 // DIGIT_BITS
DIGIT_LSB_MASK = sum(1 << bit for bit in range(0, 64, DIGIT_BITS))
SKETCH_COLUMNS = [f"sketch_{i}" for i in range(N_MINHASHES // DIGITS_PER_WORD)]
MIN_EQUAL_DIGITS = 19

# Unrelated lines also share common n-grams, but at arbitrary positions, whereas edits shift an n-gram by a bounded
# distance. A second digit therefore records the zone (position bucket) where each MinHash's n-gram first occurs.
N_ZONES = 1 << DIGIT_BITS
ZONE_COLUMNS = [f"zones_{i}" for i in range(len(SKETCH_COLUMNS))]
BYTE_LSB_MASK = sum(1 << bit for bit in range(0, 64, 8))
GUARD_BIT = DIGIT_BITS + 1
# If fewer than STRONG_MATCH_DIGITS digits match, at least MIN_ALIGNED_DIGITS of them must be within the max zone shift.
STRONG_MATCH_DIGITS = 28
MIN_ALIGNED_DIGITS = 14

# The character count signature covers 16 character classes in each half of a line, using one byte per count. Lines
# longer than MAX_COUNTED_CHARS allow too many edits for the filter to be selective.
CHAR_COUNT_COLUMNS = [f"tally_{i}" for i in range(4)]
MAX_COUNTED_CHARS = 240

WORDS_PER_SEGMENT = 64
# Lines with an edit budget up to this value are short enough to compare directly.
MAX_DIRECT_EDITS = 16
# Up to this edit budget, comparing lines directly is cheaper than comparing them segment by segment.
MAX_SEGMENT_EDITS = 200


def normalize_words(line: Column) -> Column:
    """Extract lowercase runs of letters, marks and digits. Joining them with spaces gives the normalized line."""
    return F.regexp_extract_all(F.lower(line), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def compute_ngram_hashes(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Replace ``normal`` with ``length, gram_size``, `HASH_COLUMNS` and `GRAM_ZONE_COLUMNS` for its character n-grams.

    Each line is padded with spaces and split into n-grams, using its own n-gram size and that of every longer line it
    could match. The last row is padded by repeating the last n-gram. Zones have a fixed width per n-gram size and are
    centered on the line's midpoint.
    """
    length = F.col("length")
    gram_size = F.col("gram_size")
    start = F.col("start")

    def get_gram_size(n_chars: Column) -> Column:
        return sum(
            ((n_chars >= threshold).cast("int") for threshold in GRAM_SIZE_THRESHOLDS),
            F.lit(2),
        )

    def extract_chunk(offset: Column) -> Column:
        return F.substring(
            "chars",
            offset * CHAR_BYTES + 1,
            (GRAMS_PER_CHUNK + gram_size - 1) * CHAR_BYTES,
        )

    def build_ngram_exprs(i: int) -> list[str]:
        offset = f"least(start + {i}, last)"
        ngram = (
            f"substring(chunk, {offset} * {CHAR_BYTES} + 1, gram_size * {CHAR_BYTES})"
        )
        zone = f"bigint((from_middle + {offset}) * zones_per_char + {N_ZONES // 2})"
        clamped_zone = f"least(greatest({zone}, 0), {N_ZONES - 1})"
        return [
            f"bigint(hash({ngram})) AS {HASH_COLUMNS[i]}",
            f"{clamped_zone} AS {GRAM_ZONE_COLUMNS[i]}",
        ]

    passthrough_columns = lines.drop("normal").columns
    max_length = F.coalesce(
        _max_similar_length(length, min_similarity), F.lit(GRAM_SIZE_THRESHOLDS[-1])
    )
    padding = F.repeat(F.lit(" "), gram_size - 1)
    # A fixed-width encoding allows indexing without a scan, and chunking avoids copying a long line for every n-gram.
    chunks = F.transform(
        F.sequence(F.lit(0), length + gram_size - 2, F.lit(GRAMS_PER_CHUNK)),
        extract_chunk,
    )
    exploded = (
        lines.withColumn("length", F.length("normal"))
        .withColumn(
            "gram_size",
            F.explode(F.sequence(get_gram_size(length), get_gram_size(max_length))),
        )
        .withColumn("zones_per_char", _zones_per_char(gram_size))
        .withColumn(
            "chars",
            F.explode(
                F.array(F.encode(F.concat(padding, "normal", padding), "UTF-32"))
            ),
        )
        .select("*", F.posexplode(chunks).alias("chunk_no", "chunk"))
        .withColumn(
            "from_middle",
            F.col("chunk_no") * GRAMS_PER_CHUNK - (length + gram_size - 2) / 2,
        )
        .withColumn(
            "last", (F.octet_length("chunk") / CHAR_BYTES).cast("int") - gram_size
        )
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), "last", F.lit(len(HASH_COLUMNS))))
        )
    )
    with unchecked_arithmetic(lines.sparkSession):
        return exploded.selectExpr(
            *passthrough_columns,
            "length",
            "gram_size",
            *chain(*map(build_ngram_exprs, range(len(HASH_COLUMNS)))),
        )


def _max_similar_length(length: Column, min_similarity: float) -> Column:
    """Return the maximum length of a similar line, or null if it is unbounded."""
    return F.try_divide(length + 1e-6, F.lit(min_similarity))


def _zones_per_char(gram_size: Column) -> Column:
    """Return the zones per character, scaled so that the zones span the longest line for this n-gram size.

    The largest n-gram size has no length limit, so positions out of range fall into the outermost zones.
    """
    return F.lit(
        [
            N_ZONES / span
            for span in (*GRAM_SIZE_THRESHOLDS, 3 * GRAM_SIZE_THRESHOLDS[-1])
        ]
    )[gram_size - 2]


def max_zone_shift(length: Column, gram_size: Column, min_similarity: float) -> Column:
    """Return the maximum number of zones an n-gram can shift in a similar line.

    Each edit shifts it by at most half a character relative to the line's midpoint.
    """
    max_length = F.least(
        _max_similar_length(length, min_similarity),
        F.lit([*GRAM_SIZE_THRESHOLDS, 1 << 30])[gram_size - 2],
    )
    zone_shift = (
        max_edit_distance(length, max_length, min_similarity)
        / 2
        * _zones_per_char(gram_size)
    )
    return F.least(F.floor(zone_shift) + 1, F.lit(N_ZONES - 1))


def compute_minhashes(ngrams: DataFrame) -> DataFrame:
    """Aggregate the output of `compute_ngram_hashes` into one MinHash signature per line and n-gram size.

    ``minima`` holds the 12-bit MinHash values, and `PACKED_COLUMNS` hold the same values bit-packed with their zones.
    Uses an aggregation because, unlike the array functions, it supports code generation. No shuffle is needed if the
    lines are already partitioned by node.
    """

    def build_minhash_agg(multiplier: int, name: str) -> Column:
        # The permuted hash fills the upper 32 bits, above the zone. Flipping the sign bit gives unsigned ordering.
        permuted = ", ".join(
            f"{value} * {multiplier << 32} + {zone}"
            for value, zone in zip(HASH_COLUMNS, GRAM_ZONE_COLUMNS)
        )
        return F.expr(f"coalesce(min(least({permuted})), 0) AS {name}")

    group_keys = ngrams.drop(*HASH_COLUMNS, *GRAM_ZONE_COLUMNS).columns
    minhash_columns = [f"minimum_{i}" for i in range(N_MINHASHES)]
    zone_exprs = [
        f"shiftleft({zone}, {32 - DIGIT_BITS}) | shiftleft(1L, 63) AS {zone}"
        for zone in GRAM_ZONE_COLUMNS
    ]
    # The multiplications overflow intentionally.
    with unchecked_arithmetic(ngrams.sparkSession):
        aggregated = (
            ngrams.selectExpr(*group_keys, *HASH_COLUMNS, *zone_exprs)
            .groupBy(group_keys)
            .agg(*map(build_minhash_agg, HASH_MULTIPLIERS, minhash_columns))
        )
    lanes = [
        f"shiftright({name}, {32 - DIGIT_BITS}) & {(1 << LANE_BITS) - 1}"
        for name in minhash_columns
    ]
    minhashes = ", ".join(f"shiftright({lane}, {DIGIT_BITS})" for lane in lanes)
    # Without this no-op explode, codegen fuses the aggregation and packing into one method too large to JIT-compile.
    with_barrier = aggregated.selectExpr("*", "explode(array(0))")
    return with_barrier.selectExpr(
        *group_keys,
        f"array({minhashes}) AS minima",
        *_bit_pack_exprs(lanes, LANE_BITS, PACKED_COLUMNS),
    )


def _bit_pack_exprs(values: list[str], shift: int, names: list[str]) -> list[str]:
    """Build SQL expressions that bit-pack ``values`` in order into the columns ``names``, ``shift`` bits apart."""
    per_word = len(values) // len(names)
    shifted = [
        f"shiftleft({value}, {i % per_word * shift})" for i, value in enumerate(values)
    ]
    return [
        f"{' | '.join(shifted[i * per_word : (i + 1) * per_word])} AS {name}"
        for i, name in enumerate(names)
    ]


def explode_lsh_bands(signatures: DataFrame, bands: range) -> DataFrame:
    """Explode the output of `compute_minhashes` into one row for each selected band of `LSH_BANDS`.

    Replaces the MinHash values with the blocking key ``block``, `SKETCH_COLUMNS` and `ZONE_COLUMNS`. Lines share a block
    if their values match in that band. Band indices are passed as data, so every selection reuses one compiled plan.
    """
    index_array = f"array({', '.join(str(idx) for band in LSH_BANDS for idx in band)})"
    minhash_indices = [
        f"{index_array}[band * {MINHASHES_PER_BAND} + {i}]"
        for i in range(MINHASHES_PER_BAND)
    ]
    lanes = [
        f"shiftright(words[{idx} DIV {LANES_PER_WORD}], {idx} % {LANES_PER_WORD} * {LANE_BITS})"
        for idx in minhash_indices
    ]
    band_values = [f"shiftright({lane}, {DIGIT_BITS}) & {0xFFF}" for lane in lanes]

    def pack_digits(shift: int, names: list[str]) -> list[str]:
        masked = [
            f"shiftright({word}, {shift}) & {0xF * LANE_LSB_MASK}"
            for word in PACKED_COLUMNS
        ]
        return _bit_pack_exprs(masked, DIGIT_BITS, names)

    return (
        mark_non_nullable(signatures)
        .selectExpr(
            "*",
            *pack_digits(DIGIT_BITS, SKETCH_COLUMNS),
            *pack_digits(0, ZONE_COLUMNS),
            f"array({', '.join(PACKED_COLUMNS)}) AS words",
        )
        .selectExpr("*", f"explode(array({', '.join(map(str, bands))})) AS band")
        .selectExpr(
            "*", f"xxhash64(band, gram_size, {', '.join(band_values)}) AS block"
        )
        .drop("minima", "words", "band", *PACKED_COLUMNS)
    )


def mark_non_nullable(df: DataFrame) -> DataFrame:
    """Coalesce all columns with 0 to make them non-nullable. Null checks make row comparisons too large to JIT-compile."""
    return df.selectExpr(*(f"coalesce({name}, 0) AS {name}" for name in df.columns))


def sketches_match(left: str, right: str) -> Column:
    """Return whether two sketches have at least `MIN_EQUAL_DIGITS` equal digits, enough of them with aligned zones.

    ``left`` and ``right`` name structs or table aliases. Both must provide their `max_zone_shift` as ``reach``.
    """

    def build_equal_mask(word: str) -> str:
        shifted = [
            f"shiftright({left}.{word} ^ {right}.{word}, {shift})"
            for shift in range(DIGIT_BITS)
        ]
        return f"~({' | '.join(shifted)}) & {DIGIT_LSB_MASK}"

    def build_aligned_mask(word: str, shift: int) -> str:
        # Give every second zone its own byte. The subtraction borrows that byte's guard bit if the other line's zone
        # is too far ahead.
        zones = {
            side: f"(shiftright({side}.{word}, {shift}) & {(N_ZONES - 1) * BYTE_LSB_MASK})"
            for side in (left, right)
        }
        margins = [
            f"(({side}.reach | {1 << GUARD_BIT}) * {BYTE_LSB_MASK} + {zones[side]} - {zones[other_side]})"
            for side, other_side in ((left, right), (right, left))
        ]
        return f"shiftright({' & '.join(margins)} & {BYTE_LSB_MASK << GUARD_BIT}, {GUARD_BIT - shift})"

    def get_min_aligned(n_equal: int) -> int:
        if n_equal < MIN_EQUAL_DIGITS:
            return MIN_EQUAL_DIGITS
        return MIN_ALIGNED_DIGITS if n_equal < STRONG_MATCH_DIGITS else 0

    aligned_masks = [
        f"({build_aligned_mask(word, 0)} | {build_aligned_mask(word, DIGIT_BITS)})"
        for word in ZONE_COLUMNS
    ]
    n_equal = " + ".join(
        f"bit_count({build_equal_mask(word)})" for word in SKETCH_COLUMNS
    )
    n_aligned = " + ".join(
        f"bit_count({build_equal_mask(word)} & {mask})"
        for word, mask in zip(SKETCH_COLUMNS, aligned_masks)
    )
    return F.expr(
        f"{n_aligned} >= array({', '.join(str(get_min_aligned(count)) for count in range(N_MINHASHES + 1))})[{n_equal}]"
    )


def char_count_signature(normalized: Column) -> dict[str, Column]:
    """Compute a line's `CHAR_COUNT_COLUMNS`. Counts use a Johnson code, so each increment flips exactly one bit."""
    midpoint = F.shiftright(F.length(normalized), 1)

    def count_char_classes(half: Column, first_class: int) -> Column:
        increments = F.lit(
            [
                (
                    1 << 8 * (char_class % 8)
                    if first_class <= char_class < first_class + 8
                    else 0
                )
                for char_class in range(16)
            ]
        )

        def johnson_encode(counts: Column) -> Column:
            codes = F.lit([0xFF << count >> 8 & 0xFF for count in range(16)]).cast(
                "array<long>"
            )
            lanes = (
                F.shiftleft(codes[F.shiftright(counts, bit).bitwiseAND(0xF)], bit)
                for bit in range(0, 64, 8)
            )
            return reduce(Column.bitwiseOR, lanes)

        # Splitting an empty string yields one element, so prepend a space to every half to keep the counts consistent.
        chars = F.split(F.concat(F.lit(" "), half), "")
        zero = F.lit(0).cast("long")
        encoded_counts = F.aggregate(
            chars,
            zero,
            lambda acc, char: acc + increments[F.ascii(char).bitwiseAND(0xF)],
            johnson_encode,
        )
        return F.when(
            F.length(normalized) <= MAX_COUNTED_CHARS, encoded_counts
        ).otherwise(zero)

    halves = F.left(normalized, midpoint), F.substr(normalized, midpoint + 1)
    return dict(
        zip(
            CHAR_COUNT_COLUMNS,
            (
                count_char_classes(half, first_class)
                for half in halves
                for first_class in (0, 8)
            ),
        )
    )


def passes_char_count_filter(left: str, right: str, max_edits: Column) -> Column:
    """Return false only if the lines in two structs or table aliases are guaranteed to be over ``max_edits`` apart.

    A substitution changes two counts. An insertion or deletion changes one and shifts the midpoint by half a character,
    and a character that crosses the midpoint changes two. Rounding the midpoint adds at most one.
    """
    hamming_distances = (
        F.bit_count(F.col(f"{left}.{word}").bitwiseXOR(F.col(f"{right}.{word}")))
        for word in CHAR_COUNT_COLUMNS
    )
    too_long_to_filter = (
        F.greatest(f"{left}.length", f"{right}.length") > MAX_COUNTED_CHARS
    )
    return too_long_to_filter | (
        reduce(operator.add, hamming_distances) <= 2 * max_edits + 1
    )


def max_edit_distance(
    length: Column, other_length: Column, min_similarity: float
) -> Column:
    """Return the largest edit distance for which ``1 - distance / max(length, other_length) >= min_similarity``."""
    return F.floor(F.greatest(length, other_length) * (1 - min_similarity) + 1e-9).cast(
        "int"
    )


def are_similar(left: Column, right: Column, min_similarity: float) -> Column:
    """Return whether two normalized lines have an edit similarity of at least ``min_similarity``. The result is exact.

    Levenshtein distance takes quadratic time. Summing it per word or per segment gives an upper bound in linear time,
    so most long near duplicates are accepted without the full computation, which exits early once over the edit budget.
    """
    max_edits = max_edit_distance(F.length(left), F.length(right), min_similarity)

    def compute_upper_bound(pattern: str) -> Column:
        left_parts, right_parts = (
            F.regexp_extract_all(line, F.lit(pattern), 0) for line in (left, right)
        )
        distances = F.zip_with(
            left_parts,
            right_parts,
            lambda a, b: F.levenshtein(F.nvl(a, F.lit("")), F.nvl(b, F.lit(""))),
        )
        return F.aggregate(distances, F.lit(0), lambda acc, x: acc + x)

    similar_by_words = (max_edits > MAX_DIRECT_EDITS) & (
        compute_upper_bound(r"[^ ]+ ?") <= max_edits
    )
    similar_by_segments = (max_edits > MAX_SEGMENT_EDITS) & (
        compute_upper_bound(rf"(?:[^ ]{{1,32}}+ ?){{1,{WORDS_PER_SEGMENT}}}")
        <= max_edits
    )
    return (
        similar_by_words
        | similar_by_segments
        | (F.call_function("levenshtein", left, right, max_edits) >= 0)
    )
