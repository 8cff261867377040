"""Word extraction for the word metrics.

A token is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return (a no-break space does not split).
Tokens are lower-cased with Unicode's full default mapping, independent of the
locale and with the final-sigma rule, which is what Spark's ``lower`` does.
Punctuation stays attached and the seven stop words below are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stop words dropped after lower-casing, exactly these seven.
STOP_WORDS = ("are", "is", "i", "can", "he", "she", "has")

# The six ASCII white-space characters that separate tokens.
TOKEN_SEPARATORS = r"[ \t\n\x0B\f\r]+"


def tokens(text: Column | str) -> Column:
    """Array of lower-cased tokens of ``text``, stop words and empty strings removed."""
    text = F.col(text) if isinstance(text, str) else text
    parts = F.split(F.lower(text), TOKEN_SEPARATORS)
    return F.filter(parts, lambda w: (w != F.lit("")) & ~w.isin(*STOP_WORDS))



def occurrences(words: Column) -> Column:
    """Each distinct word of an array with how often it occurs: ``array<struct<word, occurrences>>``.

    Equal words stand side by side once sorted, so the work grows with the array's length.
    """

    def count(ordered: Column) -> Column:
        opens = lambda word, at: F.when((at == 0) | (word != F.get(ordered, at - 1)), at)
        starts = F.array_compact(F.transform(ordered, opens))

        def runs(first: Column) -> Column:
            end = lambda k: F.coalesce(F.get(first, k + 1), F.size(ordered))
            return F.transform(first, lambda at, k: F.struct(
                F.get(ordered, at).alias("word"), (end(k) - at).cast("long").alias("occurrences")
            ))

        return F.get(F.transform(F.array(starts), runs), F.lit(0))

    # an array of one array names what is used several times, so it is made once
    return F.get(F.transform(F.array(F.sort_array(words)), count), F.lit(0))
