"""A global ordering of words by ascending frequency, without a vocabulary join.

Each line containing a word increments one of a fixed number of hashed counters. The log-scaled counts, called
levels, form a single 1 MB array that is sent to every task, regardless of corpus size. Hash collisions
overestimate a word's frequency, which can slow down a similarity join but never causes a missed match.

Counting and ordering both use the output of ``word_hashes``, so each text is tokenised and hashed only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_repeat,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    least,
    lit,
    log2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from quayside.llm.documents import store
from quayside.session import setting

COUNTER_BITS = 20

# A word is common if it exceeds both this occurrence count and this fraction of all occurrences.
COMMON_USES, COMMON_SHARE = 1000, 5e-5

_LEVELS_PER_DOUBLING = 4
_COMMON_LEVEL = 127
_HASH_BITS = 56

# Adjacent counters are aggregated as columns of a single row (a block), so each task shuffles far fewer rows.
_BLOCK_BITS = 3

_FAST_GROUP_BITS = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"


def word_hashes(line: Column) -> Column:
    """Hash the distinct words of a line. The line must contain no whitespace other than plain spaces."""
    hashes = transform(split(line, " "), lambda word: xxhash64(word))
    return array_except(hashes, array(xxhash64(lit(""))))


def _counter_index(hashed: Column) -> Column:
    return shiftrightunsigned(hashed, 64 - COUNTER_BITS)


def _count_blocks(lines: DataFrame, column: str) -> DataFrame:
    """Return the counter values of each non-empty ``block`` as the array ``uses``."""
    block_size = 1 << _BLOCK_BITS
    counter = col("counter")
    hashes = lines.select(explode(column).alias("hashed"))
    counters = hashes.select(_counter_index(col("hashed")).alias("counter"))
    counts = array(
        *(
            F.count(when(counter.bitwiseAND(block_size - 1) == i, 1))
            for i in range(block_size)
        )
    )
    blocks = counters.groupBy(shiftright(counter, _BLOCK_BITS).alias("block"))
    with setting(lines.sparkSession, _FAST_GROUP_BITS, str(COUNTER_BITS - _BLOCK_BITS)):
        return store(blocks.agg(counts.alias("uses")))


def compute_frequency_levels(lines: DataFrame, column: str) -> DataFrame:
    """Return one row with the frequency levels of a column's hashes, as an array of bytes to fit in CPU cache."""
    blocks = _count_blocks(lines, column)
    total_count = (
        blocks.select(explode("uses").alias("uses")).agg(F.sum("uses")).first()[0] or 0
    )
    common_threshold = max(COMMON_USES, COMMON_SHARE * total_count)

    def to_level(count: Column) -> Column:
        log_count = least(
            log2(count + 1) * _LEVELS_PER_DOUBLING, lit(_COMMON_LEVEL - 1)
        )
        return (
            when(count > common_threshold, _COMMON_LEVEL)
            .otherwise(log_count)
            .cast("byte")
        )

    all_blocks = (
        lines.sparkSession.range(1 << (COUNTER_BITS - _BLOCK_BITS))
        .toDF("block")
        .join(blocks, "block", "left")
    )
    counts = coalesce("uses", array_repeat(lit(0).cast("long"), 1 << _BLOCK_BITS))
    sorted_blocks = sort_array(
        collect_list(struct("block", transform(counts, to_level).alias("levels")))
    )
    return store(all_blocks.agg(flatten(sorted_blocks["levels"]).alias("levels")))


def _encode_token(hashed: Column) -> Column:
    # Levels are never null, but Spark only uses a primitive sort when the array's elements are non-nullable.
    level = shiftleft(col("levels")[_counter_index(hashed)].cast("long"), _HASH_BITS)
    return coalesce(
        level.bitwiseOR(shiftrightunsigned(hashed, 64 - _HASH_BITS)), lit(0)
    )


def with_tokens(lines: DataFrame, column: str, levels: DataFrame) -> DataFrame:
    """Add the ``size`` and sorted ``tokens`` of a column of hashes. A token packs a level (high bits) and a hash."""
    # A lambda cannot reference a subquery directly, but Spark inlines a column that is used only once.
    with_levels = lines.withColumn("levels", levels.scalar())
    tokens = sort_array(transform(column, _encode_token))
    return with_levels.select(*lines.columns, tokens.alias("tokens")).withColumn(
        "size", size("tokens")
    )


def is_common(token: Column) -> Column:
    """Return whether a token is frequent enough that its rows could overload a single task."""
    return token >= _COMMON_LEVEL << _HASH_BITS
