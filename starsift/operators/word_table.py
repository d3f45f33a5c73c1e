"""Per-word lookups against a table such as a lexicon or a lemma dictionary."""

import json
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.errors import InputError
from starsift.operators.joins import join_lookup
from starsift.scratch import materialize

# Adds a few megabytes to the query plan. Manually curated word lists are far smaller.
MAX_INLINE_ENTRIES = 100_000

# Entries are small, so the broadcast row limit is higher than for other tables: about 100 MB.
_MAX_BROADCAST_ENTRIES = 1_000_000

_ENTRIES_PER_BUCKET = 2


def _identity(word: Column) -> Column:
    return word


class WordTable:
    """A lookup table of unique words (first column) and their values (second column).

    A table of up to ``max_inline`` entries is inlined as a literal in the query plan, so lookups
    need no shuffle, and ``in_memory`` holds the entries for batch lookups. A larger table is
    joined, and its ``in_memory`` is None.
    """

    def __init__(self, entries: DataFrame, max_inline: int = MAX_INLINE_ENTRIES):
        self._entries = entries.toDF("_word", "_value").dropna()
        rows = (
            self._entries.withColumn("_hash", F.hash("_word"))
            .limit(max_inline + 1)
            .toArrow()
        )
        self._value_of = self._inline(rows) if len(rows) <= max_inline else None
        self.in_memory = (
            rows.drop_columns("_hash").combine_chunks() if self._value_of else None
        )

    def look_up(
        self,
        df: DataFrame,
        output_col: str,
        words: Column | str,
        key: Callable[[Column], Column] = _identity,
    ) -> DataFrame:
        """Set ``output_col`` to the values of ``words`` whose ``key`` is in the table, in order."""
        return self.map_words(df, output_col, words, lambda _, value: value, key)

    def map_words(
        self,
        df: DataFrame,
        output_col: str,
        words: Column | str,
        map_fn: Callable[[Column, Column], Column],
        key: Callable[[Column], Column] = _identity,
    ) -> DataFrame:
        """Set ``output_col`` to the non-null results of ``map_fn(word, value)``, in word order.

        ``value`` is the table's value for ``key(word)``, or null if there is no match.
        """
        if self._value_of:
            mapped = F.transform(
                words, lambda word: map_fn(word, self._value_of(key(word)))
            )
            return df.withColumn(output_col, F.array_compact(mapped))
        # Materialize the rows: their ids are nondeterministic and could change on a task retry.
        indexed = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
        item = F.col("_item")
        exploded = indexed.select("*", F.posexplode(words).alias("_at", "_item"))
        keyed = exploded.withColumn("_word", key(item))
        mapped = (
            join_lookup(keyed, self._entries, "_word", "left", _MAX_BROADCAST_ENTRIES)
            .select("_row", "_at", map_fn(item, F.col("_value")).alias("_result"))
            .where(F.col("_result").isNotNull())
            .groupBy("_row")
            .agg(
                F.sort_array(F.collect_list(F.struct("_at", "_result"))).alias(
                    "_mapped"
                )
            )
        )
        return (
            indexed.join(mapped, "_row", "left")
            .withColumn(output_col, F.coalesce("_mapped._result", F.array()))
            .drop("_row", "_mapped")
        )

    def _inline(self, rows: pa.Table) -> Callable[[Column], Column]:
        # Spark map lookups are linear scans, so hash the entries into many small maps.
        buckets = [{} for _ in range(len(rows) // _ENTRIES_PER_BUCKET + 1)]
        for word, value, word_hash in zip(*rows.to_pydict().values()):
            if buckets[word_hash % len(buckets)].setdefault(word, value) != value:
                raise InputError(f"The word list gives '{word}' two different values")
        value_type = self._entries.schema["_value"].dataType.simpleString()
        hash_table = F.from_json(
            F.lit(json.dumps(buckets)), f"array<map<string, {value_type}>>"
        )
        return lambda word: hash_table[F.pmod(F.hash(word), F.lit(len(buckets)))][word]
