"""Small made-up documents with odd rows for the tests of the corpus operators."""

import random

from pyspark.sql.types import LongType, StringType, StructField, StructType

#: Extra columns have names that operators use for their own columns.
DOCUMENTS = StructType([StructField("doc_id", LongType()), StructField("text", StringType()), StructField("lang", StringType()),
                        StructField("source", StringType()), StructField("n_chars", LongType()), StructField("id", StringType()),
                        StructField("part", StringType()), StructField("size", LongType())])


def words(random_, count, letters="abcdefgh"):
    return ["".join(random_.choices(letters, k=random_.randint(2, 6))) for _ in range(count)]


def texts():
    """Texts with exact and near copies, shared passages, repeats, odd white space, and very long and empty ones."""
    r = random.Random(5)
    passage = words(r, 30)
    out = [" ".join(words(r, 40) + passage + words(r, 20)), "\n".join(words(r, 5) + passage), " ".join(passage),
           "a b", "", None, " \t\n ", "x", "Ünïcode 漢字 😀 don't  we'll ok\x0b12 34", " ".join(["same"] * 60), " ".join(["same"] * 30)]
    long = words(r, 3000)
    out += [" ".join(long), " ".join(long[:1500] + ["changed"] + long[1501:]), " ".join(long)]
    near = words(r, 300)
    for i in range(12):
        near[(i * 37) % 300] = "edit"
        out.append(" ".join(near))
    out += [" ".join(words(r, r.randint(1, 50))) for _ in range(20)]
    return out


def documents(spark):
    found = texts()
    rows = [(i * 3 % 101, t, ("en", "de", None)[i % 3], ("web", "book", None, "web")[i % 4], 1, "z", "p", 9) for i, t in enumerate(found)]
    rows += [rows[0], (None, found[0], "en", None, None, None, None, None), (None, None, None, None, None, None, None, None), rows[5]]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(5)
