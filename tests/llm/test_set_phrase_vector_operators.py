"""Similar shingle sets, collocations and whitening against plain versions, odd rows included."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotebill.llm import collocations, jaccard_join, whitening

DOCS = "doc_id bigint, text string, lang string, node string, shingles string, n bigint, words string"


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, "mine", "mine", 0, "mine") for i, t, lang in rows], DOCS)


def plain_lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def shingles(text, k=4):
    words = [w for w in re.split("[ \t\n\v\f\r]+", plain_lower(text)) if w]
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def plain_components(rows, percent):
    sets = [(i, shingles(t)) for i, t in rows]
    group = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if x & y and 100 * len(x & y) >= percent * len(x | y):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min((i for (i, _), h in zip(sets, group) if h == g and i is not None), default=None) for g in set(group)}
    return sorted(((i, len(x), least[g]) for (i, x), g in zip(sets, group)), key=str)


def made_up_texts(sizes, seed):
    """Texts made up for the test: families that differ in a few words at their ends, and copies."""
    pick = random.Random(seed)
    for _ in range(60):
        words = [pick.choice("abcdefghij") + pick.choice("xyz") for _ in range(pick.randint(*sizes))]
        for _ in range(pick.randint(1, 6)):
            near = list(words)
            for _ in range(pick.randint(0, 3)):
                near = near[1:] if pick.random() < 0.3 else [*near, pick.choice("abc")]
            yield " ".join(near)


@pytest.mark.parametrize("sizes", [(1, 14), (8, 40), (100, 300)])
@pytest.mark.parametrize("percent", [60, 85])
def test_no_link_between_sets_is_lost(spark, sizes, percent):
    rows = list(enumerate(made_up_texts(sizes, sum(sizes))))
    got = jaccard_join.similar_sets(table(spark, [(i, t, "en") for i, t in rows]), "doc_id", "text", percent=percent).collect()
    assert sorted(map(tuple, got), key=str) == plain_components(rows, percent)


def test_odd_texts_are_linked_as_stated(spark):
    long = " ".join(f"word{i}" for i in range(30_000))
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "One two"), (5, "one\vTWO"), (5, "one two"), (None, "one two"), (None, "alone"),
            (7, long), (6, long + " more"), (8, "É é"), (9, "é é"), (10, None)]
    got = jaccard_join.similar_sets(table(spark, [(i, t, "en") for i, t in rows]), "doc_id", "text").collect()
    assert sorted(map(tuple, got), key=str) == plain_components(rows, 85)
    assert jaccard_join.similar_sets(table(spark, []), "doc_id", "text").collect() == []


def test_large_clusters_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PART_SHINGLES", 300)
    rows = list(enumerate(made_up_texts((60, 61), 5)))
    got = jaccard_join.similar_sets(table(spark, [(i, t, "en") for i, t in rows]), "doc_id", "text").collect()
    assert sorted(map(tuple, got), key=str) == plain_components(rows, 85)


def test_sets_that_only_share_a_passage_are_not_compared(spark):
    """A chain of texts of invented words, each with a third of the one before, is no cluster; copies with
    one word changed are."""
    words = [f"w{i}" for i in range(4000)]
    chain = [(i, " ".join(words[100 * i : 100 * i + 150]), "en") for i in range(30)]
    near = [(30 + i, " ".join(words[3500:3650] + [f"x{i}"] + words[3650:3800]), "en") for i in range(3)]
    sets = jaccard_join.shingle_sets(table(spark, chain + near), "doc_id", "text", 4, 85).localCheckpoint()
    names = {r.node: r.id for r in sets.collect()}
    met = {frozenset((names[r.a], names[r.b])) for r in jaccard_join._meetings(sets, 85).collect()}
    assert set().union(*met) == {30, 31, 32}


def test_sketches_never_part_linked_sets():
    rng = np.random.default_rng(3)
    for size in (1, 5, 63, 64, 127, 128, 500, 1023, 1030, 5000):
        whole = rng.integers(0, 1 << 63, size, np.uint64)
        for cut in range(0, size * 15 // 100 + 1, max(1, size // 40)):
            part = whole[cut:]
            assert jaccard_join._may_link((size, jaccard_join.sketch(whole)), (len(part), jaccard_join.sketch(part)), 85)
            assert jaccard_join._may_link((len(part), jaccard_join.sketch(part)), (size, jaccard_join.sketch(whole)), 85)


def test_the_light_limit_follows_the_costs():
    assert jaccard_join.light_limit({}) == 0
    assert jaccard_join.light_limit({6: 1000, 7: 1000}) >= 7
    assert jaccard_join.light_limit({30: 1000, 32: 1000}) < 30


def plain_collocations(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\n\v\f\r]", plain_lower(text)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            totals[lang or "und"] += len(words)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= f[p[i:j]]}
        best = []
        for p in frequent.keys() - inside:
            score, k = min((1000 * f[p] * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(best)[:top])]
    return sorted(found)


def test_collocations_match_a_plain_count(spark):
    # Texts made up for the test; words repeat, cross pieces and differ only in case or in an accent.
    pick = random.Random(3)
    phrases = ["New York", "new york CITY", "à la carte", "a a a a a a", "x.y", "one, two", "tab\tbed", "line\nend", "É é"]
    rows = [(i, pick.choice(["", " ", ". "]).join(pick.choice(phrases) + " " + pick.choice("abcde") for _ in range(pick.randint(1, 30))),
             pick.choice(["en", "fr", None])) for i in range(300)]
    rows += [(1000, None, "en"), (1001, "", "de"), (1002, " .. ", "de"), (1003, "new york " * 3000, "en"), rows[0]]
    for least, top in ((5, 2000), (40, 7)):
        got = collocations.top_collocations(table(spark, rows), least=least, top=top).collect()
        assert sorted(map(tuple, got)) == plain_collocations(rows, least, top)
    assert collocations.top_collocations(table(spark, [])).collect() == []


def test_rare_words_are_counted_but_not_kept(spark):
    texts = spark.createDataFrame([("en", f"To be rare{i}") for i in range(6)], "lang string, text string").coalesce(1)
    frequent = collocations._bitmap(collocations._candidate_words(texts, 6))
    [block] = collocations.word_occurrences(texts, frequent).collect()
    assert sorted((w.word, w.n) for w in block.words) == [("be", 6), ("to", 6)]
    assert block.total == 18 and len(block.names) == 16


@pytest.mark.parametrize("held", [1, 1 << 18])
def test_words_are_added_up_over_blocks(spark, monkeypatch, held):
    def each_text(batches):
        for batch in batches:
            for lang, text in zip(*batch.columns):
                yield lang.as_py(), text.as_py().encode()

    monkeypatch.setattr(collocations, "_by_language", each_text)
    monkeypatch.setattr(collocations, "_HELD_WORDS", held)
    texts = spark.createDataFrame([(lang, "to be or not to be") for lang in ["en", "fr"] * 50], "lang string, text string").coalesce(1)
    blocks = collocations.word_occurrences(texts, np.full((1 << collocations._MAP_BITS) // 8, 255, np.uint8)).collect()
    assert len(blocks) > 20 and sum(b.total for b in blocks) == 600
    words = [(b.lang, w.word, w.n) for b in blocks for w in b.words]
    for lang in ("en", "fr"):
        assert sum(n for at, word, n in words if (at, word) == (lang, "be")) == 100
    assert len(words) == (8 if held > 1 else 4 * len(blocks))


def test_frequent_words_are_added_up_without_a_row_for_each(spark):
    # Made-up words; every task meets all of them.
    texts = spark.range(40).select(F.when(F.col("id") % 2 == 0, "en").otherwise("fr").alias("lang"), F.concat_ws(
        " ", F.transform(F.sequence(F.lit(1), F.lit(3000)), lambda i: F.concat(F.lit("é"), i.cast("string")))).alias("text")).repartition(4)
    blocks = collocations.word_occurrences(texts, np.full((1 << collocations._MAP_BITS) // 8, 255, np.uint8))
    words = collocations._frequent_words(blocks, 20)
    assert sorted(map(tuple, words.select("lang", "word", "n").collect())) == sorted(
        (lang, f"é{i}", 20) for lang in ("en", "fr") for i in range(1, 3001))
    assert collocations._frequent_words(blocks, 21).isEmpty()
    assert "Generate" not in words._jdf.queryExecution().toString()


def test_phrases_of_a_block_take_little_more_than_their_codes():
    phrases = np.random.default_rng(4).integers(0, 300, 80_001).astype(np.uint64)
    for have in (phrases, phrases * (phrases > 290), phrases[:5], phrases[:0], phrases[:5] * np.uint64(0)):
        places, codes, names = (column[0].as_py() for column in collocations._block(have, {}).columns)
        back = collocations._phrases(places, codes, names)
        assert (back[: len(have)] == have).all() and not back[len(have) :].any()
        assert len(places) + len(codes) <= len(have) / 8 + 1 + 2 * np.count_nonzero(have)


def test_python_gets_few_blocks_at_a_time(spark, monkeypatch):
    # Texts made up for the test.
    texts = [(i, " ".join(f"w{j % 5000}" for j in range(i, i + 60_000)), "en") for i in range(24)]
    merged, key = collocations._merged, "spark.sql.execution.arrow.maxBytesPerBatch"

    def watched(batches, frequent):
        def small():
            for batch in batches:
                assert batch.nbytes < 1 << 20
                yield batch

        return merged(small(), frequent)

    monkeypatch.setattr(collocations, "_merged", watched)
    monkeypatch.setattr(collocations, "_BATCH", "256k")
    before = spark.conf.get(key)
    phrases, _ = collocations.frequent_phrases(table(spark, texts).coalesce(1), longest=2)
    assert phrases.where("size(words) = 2").count() == 5000
    assert spark.conf.get(key) == before


@pytest.mark.parametrize("spread", [1, 300, 1 << 40])
def test_scatter_is_exact(spread):
    x = np.random.default_rng(1).integers(-spread, spread, (333, 5))
    x[:, 3] = 7  # a dimension that never varies
    exact = x.astype(object)
    assert (whitening.scatter(x) == exact.T @ exact).all()


VECTORS = "vec_id bigint, embedding array<float>, component string, x string"


def test_whitened_vectors_have_unit_covariance(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(400, 6)) * [5, 4, 3, 2, 1, 0]).astype("f4")
    rows = [(i, v.tolist(), "mine", "mine") for i, v in enumerate(vectors)]
    rows += [(900 + i, rows[0][1], "mine", "mine") for i in range(50)]  # copies count once
    rows += [(-1, None, "", ""), (-2, [1.0] * 5 + [None], "", ""), (-3, [math.nan] * 6, "", ""), (-4, [math.inf] * 6, "", ""), (-5, [], "", ""), (-6, [1.0], "", "")]
    got = whitening.whiten(spark.createDataFrame(rows, VECTORS), "vec_id", "embedding", 5).toPandas()
    x = np.floor(vectors.astype(float) * 256).astype(int)
    assert len(got) == 450 * 5 and set(got.n) == {400} and got.identity_error.max() < 1e-9
    deviation = ((400 * x - x.sum(0)) ** 2).sum(1)
    wide = got[got.vec_id < 400].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert got[got.component == 1].set_index("vec_id").deviation[:400].sort_index()[:400].tolist() == deviation.tolist()
    assert np.allclose(np.cov(wide.T, bias=True), np.eye(5), atol=1e-9)
    variances = np.sort(np.linalg.eigvalsh(np.cov(x.T, bias=True)))[::-1]
    assert np.allclose(got[got.vec_id == 3].sort_values("component").explained, variances[:5] / variances.sum())


@pytest.mark.parametrize("rows", [[], [(1, None, "", "")], [(1, [1.0, 2.0], "", "")] * 3], ids=["empty", "null", "alike"])
def test_vectors_that_do_not_vary_give_no_rows(spark, rows):
    got = whitening.whiten(spark.createDataFrame(rows, VECTORS), "vec_id", "embedding")
    assert got.collect() == [] and got.columns[:2] == ["vec_id", "component"]
