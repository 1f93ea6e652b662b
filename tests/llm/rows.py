"""Small made-up texts and brute-force versions that the tests of the corpus operators compare with."""

import random
from itertools import combinations

from pyspark.sql import types as T

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rank string, __id string"


def words(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def corpus(seed=1):
    """Documents with copies, near copies, shared passages, odd white space and empty texts, made up for the tests."""
    rng = random.Random(seed)
    texts = [" ".join(words(rng, rng.randrange(1, 160))) for _ in range(60)]
    base = words(rng, 200)
    for i in range(25):  # near copies around the similarity limit
        copy = list(base)
        for _ in range(i % 9):
            copy[rng.randrange(200)] = f"x{rng.randrange(99)}"
        texts.append(" ".join(copy))
    passage = words(rng, 64)
    texts += [" ".join(words(rng, 30) + passage[i:] + words(rng, 20)) for i in range(16)]
    texts += [texts[3], texts[3].upper(), texts[5] + "\n", None, "", " \t\n", "one", "ONE", "a b c d", " x y",
              "é" * 50, "same " * 300, "same " * 299]
    rows = [(i, t, "xx", None if i % 7 == 0 else f"s{i % 4}", len(t or ""), "r", "k") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def components(ids, links):
    """The smallest id that links lead to, for each id."""
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            if least[a] != low or least[b] != low:
                least[a] = least[b] = low
                changed = True
    return least


def similar_pairs(sets, percent):
    for (a, s), (b, t) in combinations(sets.items(), 2):
        if s and t and 100 * len(s & t) >= percent * len(s | t):
            yield a, b


VECTORS = T.StructType([T.StructField("vec_id", T.LongType()), T.StructField("embedding", T.ArrayType(T.FloatType())),
                        T.StructField("label", T.IntegerType()), T.StructField("key", T.StringType())])
