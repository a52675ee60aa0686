"""Operators on whole tables, compared with brute-force versions on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from podium.llm import components, jobs, mixing, quality_rules, sharding, simhash, url_filter
from podium.llm.common import numbered, word_count

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made-up texts: none, blank, odd white space, repeats, symbols and one long text.
TEXTS = [None, "", " \t\n", "one", "one two", "a b c a b c", "a a a a a", "x\ny\nx\n\n \n \nx", "a\x0bb\x1cc\xa0d",
         "#*$ %&|<> ok", "é 漢字 é 漢字 é 漢字", "Same words here and Same words here", "lorem ipsum " * 20_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 3 else None, i) for i, t in enumerate(TEXTS)]
    rows += [(3, "one", "en", "s1", 0), (None, "two words", None, None, None), (None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size long")


def measure(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i:i + 3])] > 1}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(quality_rules.SYMBOLS, text)),
            len(lines) - len(set(lines)), len(covered))


def test_measures(docs):
    found = quality_rules.measured(docs.withColumn("words", F.lit(1)))
    assert "words" in found.columns
    for row in found.collect():
        assert tuple(row[m] for m in quality_rules.MEASURES) == measure(row.text)


def test_limits_follow_the_group(spark):
    rows = [(i, "en" if i < 600 else "de", "s", 100, 500, (i % 5) * (1 if i < 600 else 20), 0, 0, 9) for i in range(1200)]
    rows += [(2000, "en", "s", 100, 500, 60, 0, 0, 9), (2001, "de", "s", 100, 500, 60, 0, 0, 9),
             (2002, None, None, 0, 0, 0, 0, 0, 0)]
    measured = spark.createDataFrame(rows, ["doc_id", "lang", "source", *quality_rules.MEASURES, "n_lines"])
    out = {r.doc_id for r in quality_rules.within_limits(measured).filter("not within").collect()}
    assert out == {2000}
    assert quality_rules.within_limits(measured.limit(0)).count() == 0


def test_no_jump_between_sizes_of_texts_and_groups(spark):
    # Made-up measures: a clean group, and texts of 40 to 100 words with 45% of them repeated.
    clean = [(i, "en", "s", 100, 500, 0, 0, 0, 9) for i in range(400)]
    short = [(1000 + n, "en", "s", n, 5 * n, 0, 0, int(0.45 * n), 5) for n in range(40, 101)]
    schema = ["doc_id", "lang", "source", *quality_rules.MEASURES, "n_lines"]
    out = quality_rules.within_limits(spark.createDataFrame(clean + short, schema)).filter("not within").collect()
    assert {r.n_words for r in out} == set(range(min(r.n_words for r in out), 101)) and min(r.n_words for r in out) < 50
    # A group's limits move from those of its language to its own, little by little.
    found = []
    for n in (150, 199, 200, 201, 250):
        rows = clean * 3 + [(5000 + i, "en", "t", 100, 500 + 10 * (i % 9), 0, 0, 0, 9) for i in range(n)]
        limits = quality_rules.limits(spark.createDataFrame(rows, schema), ("lang", "source"))
        found.append(limits.filter("source = 't'").first().word_length)
    steps = [b - a for a, b in zip(found, found[1:], strict=False)]
    assert all(s >= -0.02 for s in steps) and max(steps[1], steps[2]) < 0.05 < found[-1] - 5.5


def test_repetitive_texts_go_and_good_ones_stay(spark, mid_dir, tmp_path):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang", "source", "text")
    # Made-up texts: 600 different words in lines of 15, and a footer line after every second or every third one.
    lines = [" ".join(f"word{15 * i + k}" for k in range(15)) for i in range(40)]
    footers = {-1: ("read more here", 2), -2: ("share this page with all your friends today", 3)}
    planted = [(i, "en", "src0", "\n".join(x + (f"\n{footer}" if n % every == 0 else "") for n, x in enumerate(lines)))
               for i, (footer, every) in footers.items()]
    planted.append((-3, "en", "src0", "\n".join(lines)))
    docs = docs.unionByName(spark.createDataFrame(planted, docs.schema))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.apply_quality_rules(spark, str(tmp_path))
    assert {r.doc_id: (r.base_failed, r.kept) for r in found.filter("doc_id < 0").collect()} == {
        -1: (False, False), -2: (False, False), -3: (False, True)}
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    good = found.join(labels.filter("quality = 1"), "doc_id").filter("not base_failed")
    assert good.count() > 0 and good.filter("not kept").count() == 0


def plain_simhash(text: str | None) -> int:
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(docs):
    for row in simhash.near_duplicate_groups(docs.withColumn("fp", F.lit("x")), 3, 2).join(docs, "doc_id").collect():
        if [t for t in TEXTS if t == row.text] and row.doc_id is not None:
            assert row.fingerprint == f"{plain_simhash(row.text):016x}"


@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_links_equal_all_pairs(spark, max_bits):
    random.seed(max_bits)
    values = {0, 1, 3, (1 << 64) - 1, 1 << 63}
    for _ in range(60):  # groups in which each value differs from an earlier one in few bits
        group = [random.getrandbits(64)]
        group += [random.choice(group) ^ sum(1 << b for b in random.sample(range(64), random.randint(1, 4))) for _ in range(6)]
        values |= set(group)
    order = sorted(values)
    root = {v: v for v in order}

    def find(v: int) -> int:
        while root[v] != v:
            v = root[v]
        return v

    for i, a in enumerate(order):
        for b in order[i + 1:]:
            if (a ^ b).bit_count() <= max_bits:
                root[find(a)] = find(b)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    links = simhash.near_links(spark.createDataFrame([(signed(v),) for v in order], "fp long"), max_bits)
    assert all(((r.a ^ r.b) & (1 << 64) - 1).bit_count() <= max_bits for r in links.collect())
    part = {r.node: r.component for r in components.connected_components(links).collect()}
    want, got = defaultdict(set), defaultdict(set)
    for v in order:
        want[find(v)].add(v)
        got[part.get(signed(v), signed(v))].add(v)
    assert sorted(map(sorted, want.values())) == sorted(map(sorted, got.values()))


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(1, 200)] + [(5000, 5000)]
    random.seed(5)
    random.shuffle(edges)
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(301), 0), **dict.fromkeys(range(1000, 1200), 1000)}


def test_groups_are_not_gathered_in_the_driver(spark, capsys):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "a b c d"), (3, "x y z")], "doc_id long, text string")
    for found in (simhash.near_duplicate_groups(docs, 3, 2), simhash.drop_near_duplicates(docs, 3, 2)):
        found.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(500))
    rows = [(4, text, 1), (2, text, 2), (2, text, 2), (9, "another text altogether", 3), (None, "third text of these", 4),
            (None, "third text of these", 4), (7, None, 5), (8, "", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key long")
    left = simhash.drop_near_duplicates(docs, 3, 2)
    assert left.columns == docs.columns
    assert sorted(r.row_key for r in left.collect()) == [2, 3, 4, 5]
    assert simhash.drop_near_duplicates(docs.limit(0), 3, 2).count() == 0


def test_keys_move_only_into_a_new_shard(spark):
    keys = spark.range(20_000)
    for n in (1, 2, 39, 1000):
        rows = keys.select(sharding.jump_shard(F.col("id"), n).alias("a"), sharding.jump_shard(F.col("id"), n + 1).alias("b"))
        assert rows.filter(f"a < 0 or a >= {n} or (b <> a and b <> {n})").count() == 0
        moved = rows.filter(f"b = {n}").count()
        assert abs(moved - 20_000 / (n + 1)) < 6 * (20_000 / (n + 1)) ** 0.5
    with pytest.raises(ValueError):
        sharding.jump_shard(F.col("id"), 0)


def test_slots_have_no_gaps(docs):
    rows = sharding.assign_shards(docs.withColumn("shard", F.lit("x")), 3, slices=4).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r.slot)
    assert len(rows) == docs.count()
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(docs.limit(0), 3).count() == 0


def test_shards_are_written_whole(docs, tmp_path):
    sharding.write_shards(sharding.assign_shards(docs, 3), str(tmp_path / "shards"))
    assert docs.sparkSession.read.parquet(str(tmp_path / "shards")).count() == docs.count()


def plain_targets(sizes: list[int], weights: list[float], share: float, most: float) -> list[float]:
    left, full = share * sum(sizes), set()
    while True:
        rest = [i for i in range(len(sizes)) if i not in full]
        level = (left - sum(most * sizes[i] for i in full)) / sum(weights[i] for i in rest) if rest else 0
        over = {i for i in rest if weights[i] * level > most * sizes[i]}
        if not over:
            return [most * s if i in full else weights[i] * level for i, s in enumerate(sizes)]
        full |= over


@pytest.mark.parametrize("sizes", [[100, 100, 100], [5, 1000, 20, 300, 40], [7], [0, 10], [0, 0]])
def test_targets(spark, sizes):
    weights = [float((3, 1, 2)[i % 3]) for i in range(len(sizes))]
    rows = list(zip(map(str, range(len(sizes))), sizes, weights, strict=True))
    sources = spark.createDataFrame(rows, "source string, source_size long, weight double")
    found = [r.target for r in mixing.share_out(sources, 1.5, 2.0).orderBy("source").collect()]
    assert found == pytest.approx(plain_targets(sizes, weights, 1.5, 2.0))


def test_mix(spark):
    rows = [(i, f"s{i % 4}" if i % 4 else None, 10 + i % 7) for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    sources = mixing.cycled_weights(mixing.source_sizes(docs), [3.0, 1.0, 2.0])
    assert [r.weight for r in sources.orderBy(F.col("source").asc_nulls_last()).collect()] == [3, 1, 2, 3]
    mixed = mixing.mix(docs, mixing.share_out(sources, 1.5, 2.0))
    for r in mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("t"),
                                         F.max("copies").alias("most")).collect():
        assert abs(r.taken - r.t) < 0.06 * r.t and r.most <= 2
    assert mixing.repeated(mixed).count() == mixed.agg(F.sum("copies")).first()[0]
    assert sorted(mixed.collect(), key=str) == sorted(mixing.mix(docs, mixing.share_out(sources, 1.5, 2.0)).collect(), key=str)


def test_mix_of_odd_rows(docs):
    sized = docs.withColumn("size", word_count(F.col("text"))).withColumn("target", F.lit("x"))
    sources = mixing.cycled_weights(mixing.source_sizes(sized), [3.0, 1.0, 2.0])
    assert mixing.mix(sized, mixing.share_out(sources, 1.5, 2.0)).filter("copies between 0 and 2").count() == docs.count()
    none = sized.limit(0)
    empty = mixing.cycled_weights(mixing.source_sizes(none), [1.0])
    assert mixing.mix(none, mixing.share_out(empty, 1.5, 2.0)).count() == 0


def test_positions_over_the_whole_table(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5003).alias("v"))
    rows = numbered(df, [F.col("v")], "at").collect()
    assert [r["at"] for r in sorted(rows, key=lambda r: r.v)] == list(range(5000))


RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block")]


def test_addresses(spark):
    cases = {
        "http://Example.com/en/1?x=/a": ("example.com", "/en/1", "example.com/en/"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/"),
        "https://a.www.example.com/en/#x": ("a.www.example.com", "/en/", "www.example.com/en/"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "http://example.com": ("example.com", "", None),
        "http://x.net/es/a://b": ("x.net", "/es/a://b", "net/es/"),
        "http://x.net?u=http://y.com/": ("x.net", "", None),
        "x.com/en/": ("", "", None), "": ("", "", None), None: ("", "", None), "http:///en/": ("", "/en/", None),
        "ftp://É.COM/\nb": ("É.com", "/\nb", "com/"),
    }
    own = ("suffix", "suffix_blocked", "entropy", "rule_verdict", "page", "features")
    pages = spark.createDataFrame([(i, u, *own) for i, u in enumerate(cases)],
                                  ", ".join(["page_id long, url string", *[f"{c} string" for c in own]]))
    rows = url_filter.judge_addresses(pages, RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r["rule"]) for r in rows] == list(cases.values())
    assert {r.verdict for r in rows} <= {"allow", "block"}
    assert all(r[c] == c for r in rows for c in own)
    assert all(r.verdict == dict(RULES)[r["rule"]] for r in rows if r["rule"])
    assert url_filter.judge_addresses(pages.limit(0), RULES).count() == 0


def test_trees_tell_labelled_addresses_apart(spark):
    random.seed(2)
    rows = []
    for i in range(600):  # blocked hosts have many digits and parameters
        bad = i % 2
        host = f"{random.randrange(10**9)}.com" if bad else f"{random.choice('abcdef') * 6}.org"
        rows.append((i, f"http://{'bad' if bad else 'fine'}.{host}/p" + "?a=1&b=2&c=3" * bad))
    rows += [(1000, "http://83728283.info/p?a=1&b=2&c=3"), (1001, "http://eeeeee.info/p")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    found = {r.page_id: r.verdict for r in url_filter.judge_addresses(pages, [("com/", "block"), ("org/", "allow")]).collect()}
    assert (found[1000], found[1001]) == ("block", "allow")
