"""Per-text word, symbol and repetition counts, computed with built-in Spark expressions and no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    explode,
    flatten,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from parcelcast.llm.corpus import get_unused_column_name, text_or_empty, split_words

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_letters",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

_TRIGRAM_FIELDS = ("first", "second", "third")


def with_measures(docs: DataFrame) -> DataFrame:
    """Add the ``MEASURES`` columns, which are all 0 for a null or blank text.

    ``word_chars`` counts the code points in words, and ``n_symbols`` counts those in ``#*$%&|<>``. ``n_lines``
    counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by any trigram that occurs more than once in the text.
    """
    temp_cols = {
        name: get_unused_column_name(docs, name)
        for name in ("words", "lines", "windows", "measures")
    }
    text, (words, lines, trigrams, measures) = text_or_empty(), map(
        col, temp_cols.values()
    )
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    counts = (
        size(words),
        length(array_join(words, "")),
        _length_without(text, "[^#*$%&|<>]+"),
        length(text) - _length_without(text, r"\p{L}+"),
        _length_without(text, r"\P{Lu}+"),
        size(lines),
        size(lines) - size(array_distinct(lines)),
        _count_words_in_repeats(trigrams),
    )
    counts_struct = struct(
        *(
            count.cast("long").alias(name)
            for name, count in zip(MEASURES, counts, strict=True)
        )
    )
    return (
        docs.withColumns(
            {temp_cols["words"]: split_words(text), temp_cols["lines"]: non_blank_lines}
        )
        .withColumn(temp_cols["windows"], _sorted_trigrams(words))
        # Use explode so the counts are evaluated once; Spark would otherwise inline them into downstream filters.
        .withColumn(temp_cols["measures"], explode(array(counts_struct)))
        .withColumns({name: measures[name] for name in MEASURES})
        .drop(*temp_cols.values())
    )


def _length_without(text: Column, pattern: str) -> Column:
    return length(regexp_replace(text, pattern, ""))


def _sorted_trigrams(words: Column) -> Column:
    """Return trigrams with their start positions, sorted so duplicates are adjacent. Partial ones are null-padded."""
    num_words = size(words)
    shifted = (
        F.slice(words, offset + 1, num_words).alias(name)
        for offset, name in enumerate(_TRIGRAM_FIELDS)
    )
    return sort_array(arrays_zip(*shifted, sequence(lit(0), num_words).alias("start")))


def _count_words_in_repeats(trigrams: Column) -> Column:
    def is_duplicate(pair: Column) -> Column:
        first, second, third = (
            pair["this"][name] == pair["next"][name] for name in _TRIGRAM_FIELDS
        )
        return when(second, first & third)

    def get_word_positions(pair: Column) -> Column:
        return array(
            *(
                pair[side]["start"] + i
                for side in ("this", "next")
                for i in range(len(_TRIGRAM_FIELDS))
            )
        )

    adjacent_pairs = arrays_zip(
        trigrams.alias("this"), F.slice(trigrams, 2, size(trigrams)).alias("next")
    )
    return size(
        array_distinct(
            flatten(
                transform(F.filter(adjacent_pairs, is_duplicate), get_word_positions)
            )
        )
    )
