"""Quality rules whose limits follow each language and source.

Texts are measured with Spark expressions.  For each language and source a
mergeable quantile sketch (KLL) of every share gives its median and a high
quantile, and a document is dropped when a share lies far above both.  What is
normal differs between groups, so limits follow them; the fewer documents a
group has, the more it leans on the merged sketches of its language.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.common import WORD, free_name

SYMBOLS = r"[#*$%&|<>]"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Per share: what it divides, how many are expected by chance, and the excess over the
# group's limit that always passes, for groups without spread.  Chance counts grow with
# the square root of the text's size, as one repeated passage is a large share of a short text.
SHARES = {
    "symbol_share": ("n_symbols", "word_chars", 0, 0.02),
    "dup_line_share": ("n_dup_lines", "n_lines", 0.6, 0.05),
    "repeat_share": ("n_repeat_words", "n_words", 2, 0.05),
    "word_length": ("word_chars", "n_words", 0, 0.5),
}


def _repeats(windows: Column) -> Column:
    """Words covered by the three-word windows that occur twice, from the windows' hashes.

    Sorted by hash, equal windows are neighbours.
    """
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    pairs = F.transform(F.array(placed), lambda s: F.filter(
        F.arrays_zip(s.alias("a"), F.slice(s, F.lit(2), F.size(s)).alias("b")), lambda p: p["a"]["h"] == p["b"]["h"]))[0]
    covered = F.transform(pairs, lambda p: F.array(*[p[k]["i"] + n for k in ("a", "b") for n in range(3)]))
    return F.size(F.array_distinct(F.flatten(covered)))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the ``MEASURES`` and ``n_lines`` (all long) of every whole text; null counts as empty.

    ``n_words`` and ``word_chars``: words between ASCII white space and their
    characters.  ``n_symbols``: characters of ``SYMBOLS``.  ``n_lines``: lines with
    a word; ``n_dup_lines``: those that equal an earlier one.  ``n_repeat_words``: words inside
    three-word windows that occur twice or more, the first time included.
    Columns of ``docs`` with these names are replaced.
    """
    docs = docs.drop(*[c for c in docs.columns if c in (*MEASURES, "n_lines") and c != text])
    words, lines, windows = (free_name(docs, n) for n in ("words", "lines", "windows"))
    whole = F.coalesce(F.col(text), F.lit(""))
    split = docs.withColumns({
        words: F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)),
        lines: F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
        "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)).cast("long")})
    hashed = split.withColumns({
        "n_words": F.size(words).cast("long"),
        "word_chars": F.char_length(F.array_join(words, "")).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        words: F.transform(words, lambda w: F.xxhash64(w))})
    count = F.greatest(F.size(words) - 2, F.lit(0))
    three = F.arrays_zip(*[F.slice(words, F.lit(k), count) for k in (1, 2, 3)])
    windowed = hashed.withColumn(windows, F.transform(three, lambda t: F.xxhash64(t["0"], t["1"], t["2"])))
    twice = F.size(F.array_distinct(windows)) < F.size(windows)
    return (windowed.withColumn("n_repeat_words", F.when(twice, _repeats(F.col(windows))).otherwise(0).cast("long"))
            .drop(words, lines, windows))


def _share(name: str) -> Column:
    over, under, chance, _ = SHARES[name]
    return F.try_divide(F.greatest(F.col(over) - chance * F.sqrt(under), F.lit(0.0)), F.col(under))


def limits(docs: DataFrame, by: tuple[str, str], high: float = 0.85, spread: float = 6.0,
           weight: int = 200) -> DataFrame:
    """Upper limits per group of measured documents: the two columns ``by`` and ``SHARES``.

    A limit is the ``high`` quantile plus ``spread`` times its distance from the
    median plus the share's own margin.  The quantile leaves room for junk above
    it, which so can't raise the limit.  Each group's own limit is averaged with
    that of all groups with the same first column, which counts like ``weight``
    documents: small groups follow the others, large ones themselves.
    """
    outer, inner = by
    own = docs.groupBy(outer, inner).agg(F.count("*").alias("n"), *[
        F.kll_sketch_agg_double(_share(s)).alias(s) for s in SHARES])
    merged = own.groupBy(F.col(outer).alias("outer")).agg(*[
        F.kll_merge_agg_double(s).alias(f"{s}_all") for s in SHARES])

    def of_sketch(sketch: Column, margin: float) -> Column:
        middle, upper = (F.when(F.kll_sketch_get_n_double(sketch) > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(q)))
                         for q in (0.5, high))
        return upper + F.lit(spread) * (upper - middle) + F.lit(margin)

    def limit(name: str) -> Column:
        alone, together = (of_sketch(F.col(c), SHARES[name][3]) for c in (name, f"{name}_all"))
        own_weight = F.col("n") / (F.col("n") + weight)
        return F.coalesce(alone * own_weight + together * (1 - own_weight), together).alias(name)

    return own.join(merged, F.col(outer).eqNullSafe(F.col("outer"))).select(outer, inner, *map(limit, SHARES))


def within_limits(docs: DataFrame, by: tuple[str, str] = ("lang", "source"), **settings) -> DataFrame:
    """Add ``within``: true if no share of the measured document passes its group's limit.

    A share that can't be formed, as in an empty text, passes.  The documents are
    read twice, so stage their measures first.
    """
    names = [free_name(docs, f"{n}_limit") for n in (*by, *SHARES)]
    table = limits(docs, by, **settings).toDF(*names)
    same = F.col(by[0]).eqNullSafe(F.col(names[0])) & F.col(by[1]).eqNullSafe(F.col(names[1]))
    passes = [F.coalesce(_share(s) <= F.col(n), F.lit(True)) for s, n in zip(SHARES, names[2:], strict=True)]
    verdict = passes[0]
    for p in passes[1:]:
        verdict = verdict & p
    return docs.drop("within").join(table, same, "left").withColumn("within", verdict).drop(*names)
