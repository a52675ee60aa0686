"""Judge web addresses by rules, and where none fits by boosted trees.

The trees learn from the addresses that rules decide.  They see lexical
features only: lengths, depth, digits, character entropy, parameters, and how
often labelled addresses with the same host ending were blocked.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.common import uniform

LEXICAL = ["url_length", "host_length", "host_depth", "path_depth", "digit_share", "entropy", "n_params",
           "secure", "suffix_blocked", "suffix_seen"]


def address_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (lower case) and ``path``; both are empty for null or without ``://``."""
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    lower = F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.withColumns({"host": lower, "path": path})


def match_rules(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Add ``rule`` and ``rule_verdict``, null where no rule fits.

    A rule such as ``("example.com/en/", "block")`` fits its host and all
    subdomains where the path starts with the rule's.  The longest wins.
    """
    found, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule, says in sorted(rules, key=lambda r: len(r[0])):
        host, _, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(f"/{path}")
        found, verdict = F.when(fits, rule).otherwise(found), F.when(fits, says).otherwise(verdict)
    return pages.withColumns({"rule": found, "rule_verdict": verdict})


def _entropy(text: Column) -> Column:
    """Bits per character; 0 for an empty text."""
    n = F.char_length(text).cast("double")
    shares = F.transform(F.array_distinct(F.split(text, "")),
                         lambda c: (n - F.char_length(F.replace(text, c, F.lit("")))) / n)
    bits = F.aggregate(F.filter(shares, lambda p: p > 0), F.lit(0.0), lambda s, p: s - p * F.log2(p))
    return F.when(n > 0, bits).otherwise(0.0)


def lexical_features(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add the features that an address has by itself, and ``suffix``: the last two labels of its host."""
    whole = F.coalesce(F.col(url), F.lit(""))
    length = F.char_length(whole).cast("double")
    query = F.regexp_extract(whole, r"\?([^#]*)", 1)
    labels = F.split("host", r"\.")
    return pages.withColumns({
        "url_length": length, "host_length": F.char_length("host").cast("double"),
        "host_depth": F.size(labels).cast("double"),
        "path_depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"),
        "digit_share": F.coalesce(F.try_divide(F.regexp_count(whole, F.lit("[0-9]")).cast("double"), length), F.lit(0.0)),
        "entropy": _entropy(whole), "n_params": F.regexp_count(query, F.lit("=")).cast("double"),
        "secure": whole.startswith("https://").cast("double"),
        "suffix": F.substring_index("host", ".", -2)})


def judge_addresses(pages: DataFrame, rules: list[tuple[str, str]], url: str = "url", sample: int = 50_000,
                    trees: int = 10, depth: int = 4, seed: int = 7) -> DataFrame:
    """Add ``host, path, rule, verdict`` (``allow`` or ``block``) to every page.

    The longest fitting rule decides; other pages are blocked if the trees,
    fitted on about ``sample`` addresses that rules decide, find that likelier.
    Without both verdicts among them every other page is allowed.  Columns of
    ``pages`` with the four names are replaced; all others stay.
    """
    # The caller's columns travel in one struct, so that none can clash with a feature.
    kept = [F.col(c) for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    pages = match_rules(address_parts(pages.select(F.struct(*kept).alias("page"), F.col(url).alias("url"))), rules)
    return _judged(pages, sample, trees, depth, seed).select("page.*", "host", "path", "rule", "verdict")


def _judged(pages: DataFrame, sample: int, trees: int, depth: int, seed: int) -> DataFrame:
    """``judge_addresses`` for a table ``page, url, host, path, rule, rule_verdict``."""
    blocked = (F.col("rule_verdict") == "block").cast("double")
    known = pages.filter("rule_verdict is not null")
    n, n_blocked = known.agg(F.count("*"), F.sum(blocked)).first()
    if not n or n_blocked in (0, n):
        return _verdict(pages, F.lit("allow"))
    share = n_blocked / n
    # Rates per host ending, drawn towards the overall rate where few addresses are labelled.
    endings = known.groupBy(F.substring_index("host", ".", -2).alias("suffix")).agg(
        ((F.sum(blocked) + 10 * share) / (F.count("*") + 10)).alias("suffix_blocked"),
        F.log1p(F.count("*").cast("double")).alias("suffix_seen"))

    def with_features(df: DataFrame) -> DataFrame:
        full = lexical_features(df).join(endings, "suffix", "left").fillna(
            {"suffix_blocked": share, "suffix_seen": 0.0})
        return VectorAssembler(inputCols=LEXICAL, outputCol="features").transform(full)

    train = with_features(known.filter(uniform(F.lit(seed), F.col("url")) < sample / n)).withColumn("label", blocked)
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=seed).fit(train.select("features", "label"))
    scored = model.transform(with_features(pages))
    return _verdict(scored, F.when(F.col("prediction") == 1, "block").otherwise("allow"))


def _verdict(pages: DataFrame, otherwise: Column) -> DataFrame:
    return pages.withColumn("verdict", F.coalesce("rule_verdict", otherwise))
