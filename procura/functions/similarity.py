"""Edit-distance name similarity and its token-set variant."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def edit_similarity(a: Column, b: Column) -> Column:
    """100 x (1 - edit distance / longer length), rounded half-up to 2 places.

    Rounded in integer arithmetic so ties follow the exact ratio. Two empty
    strings are identical (100).
    """
    d = F.levenshtein(a, b)
    m = F.greatest(F.length(a), F.length(b))
    scaled = F.floor(((m - d).cast("long") * 20000 + m) / (m.cast("long") * 2))
    return F.when(m == 0, F.lit(100.0)).otherwise(scaled.cast("double") / F.lit(100.0))


def name_similarity(name: Column, master_name: Column) -> Column:
    """Similarity of a record's name to its entity's name: both NULL gives 0,
    one NULL gives NULL."""
    return F.when(name.isNull() & master_name.isNull(), F.lit(0.0)).otherwise(edit_similarity(name, master_name))


def token_set_similarity(left: Column, right: Column) -> Column:
    """Best edit similarity among the shared-word string I and I extended by
    each side's other words (X, Y): max(sim(I, X), sim(I, Y), sim(X, Y)).

    Words are the distinct space-separated tokens, sorted by code point. A
    comparison with an empty string scores 0.
    """
    lw = F.array_distinct(F.filter(F.split(left, " "), lambda w: w != ""))
    rw = F.array_distinct(F.filter(F.split(right, " "), lambda w: w != ""))
    shared = F.array_join(F.array_sort(F.array_intersect(lw, rw)), " ")
    only_l = F.array_join(F.array_sort(F.array_except(lw, rw)), " ")
    only_r = F.array_join(F.array_sort(F.array_except(rw, lw)), " ")
    x = F.trim(F.concat_ws(" ", shared, only_l))
    y = F.trim(F.concat_ws(" ", shared, only_r))

    def sim(a, b):
        return F.when((F.length(a) == 0) | (F.length(b) == 0), F.lit(0.0)).otherwise(edit_similarity(a, b))

    return F.greatest(sim(shared, x), sim(shared, y), sim(x, y))
