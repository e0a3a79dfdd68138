"""Corpus operators on small tables that the tests make up, odd rows included."""

import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quotebill.llm import byte_bpe, jobs, language_id, line_dedup, order_minhash, packing, quote_threads, search, sharding, simhash, toxicity
from quotebill.llm.components import connected_components
from quotebill.llm.neighbours import with_next

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, fingerprint string, ids string, shard string"

#: Null, empty and blank texts, a repeated row, a null id and a long text; made up.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "the cat sat on the mat"), (5, "the cat sat on the mat"),
       (None, "no id here at all"), (7, "word " * 20_000), (8, "ÀÉ ß 漢字 🙂 <|endoftext|>"), (9, None)]


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "site", 0, "mine", "mine", "mine") for i, t in rows], DOCS)


@pytest.fixture(params=[ODD, []], ids=["odd", "empty"])
def odd(request, spark):
    return table(spark, request.param)


def test_boilerplate_is_relative_to_the_host(spark):
    pages = [("a", "MENU\n\npage %d" % i) for i in range(10)] + [("b", "own %d" % i) for i in range(60)] + [("b", " MENU \nx")] * 5
    pages += [(None, "MENU"), ("a", None)]
    docs = spark.createDataFrame(pages, "source string, text string")
    got = line_dedup.drop_boilerplate(docs, max_ratio=0.1, min_pages=5, dropped="n").collect()
    kept = lambda host: sorted((r.text for r in got if r.source == host and r.text is not None))
    assert kept("a") == sorted("\npage %d" % i for i in range(10))
    assert kept("b").count(" MENU \nx") == 5 and kept(None) == ["MENU"]
    assert sum(r.n for r in got) == 10 and len(got) == len(pages)


def test_lines_on_few_pages_of_a_large_host_go(spark):
    # Pages made up for this test: lines on 10, 3 and 1.2% of them are boilerplate, one on 0.8% is not.
    planted = {"on 50": 50, "on 15": 15, "on 6": 6, "on 4": 4}
    pages = [("a", "\n".join([f"page {i}", *(line for line, n in planted.items() if i % (500 // n) == 0 and i // (500 // n) < n)])) for i in range(500)]
    got = line_dedup.drop_boilerplate(spark.createDataFrame(pages, "source string, text string")).collect()
    left = [line for r in got for line in r.text.split("\n")]
    assert {line: left.count(line) for line in planted} == {"on 50": 0, "on 15": 0, "on 6": 0, "on 4": 4} and len(left) == 504


def plain_simhash(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ").replace("\t", " ").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_matches_its_definition():
    for _, text in ODD:
        assert simhash.simhash(text.encode() if text else None) & (1 << 64) - 1 == plain_simhash(text)


def test_close_fingerprints_are_all_linked(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_ROWS", 8)  # so that groups are split
    rng = random.Random(3)
    prints = set()
    for _ in range(40):
        at = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 12)):
            prints.add(at)
            for _ in range(rng.randrange(1, 6)):
                at ^= 1 << rng.randrange(64)
    prints = sorted(prints)
    label = {p: p for p in prints}

    def root(x):
        while label[x] != x:
            x = label[x]
        return x

    for a, b in itertools.combinations(prints, 2):
        if (a ^ b).bit_count() <= 4:
            label[root(a)] = root(b)
    expected = {frozenset(p for p in prints if root(p) == r) for r in set(map(root, prints))}
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    links = simhash.close_links(spark.createDataFrame([(signed(p),) for p in prints], "f bigint"), "f")
    found = {}
    for r in connected_components(links, "a", "b").collect():
        found.setdefault(r.component, set()).add(r.node & (1 << 64) - 1)
    alone = set(prints).difference(*found.values())
    assert {frozenset(g) for g in found.values()} | {frozenset([p]) for p in alone} == expected


def test_one_row_of_each_group_stays(spark, odd):
    kept = simhash.drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    assert sorted((r.doc_id is None, r.doc_id) for r in kept.collect()) == (
        [(False, 1), (False, 4), (False, 5), (False, 7), (False, 8), (True, None)] if odd.count() else [])


def test_next_row_goes_around(spark):
    ids = random.Random(5).sample(range(100_000), 5000)
    rows = spark.createDataFrame([(i, str(i)) for i in ids], "id bigint, v string")
    ids.sort()
    assert {r.id: int(r.next_v) for r in with_next(rows, "id", ["v"]).collect()} == dict(zip(ids, ids[1:] + ids[:1]))


def test_order_minhash_sees_order(spark):
    rng = random.Random(1)
    words = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    moved = words[200:] + words[:200]
    texts = [" ".join(w) for w in (words, words[:390] + ["new"], moved, [f"v{i}" for i in range(400)])]
    rows = spark.createDataFrame([(*texts,)], "a string, b string, c string, d string")
    prints = rows.select(*[order_minhash.fingerprint(F.col(c)).alias(c) for c in "abcd"])
    same, near, swapped, other = prints.select(*[order_minhash.likeness(F.col("a"), F.col(c)) for c in "abcd"]).first()
    assert same == 1 and near > 0.8 and other == 0 and swapped < 0.75 < near


def test_repeated_words_are_numbered(spark):
    rows = spark.createDataFrame([("a b c " * 50, "a b c " * 100)], "a string, b string").select(
        *[order_minhash.fingerprint(F.col(c)).alias(c) for c in "ab"])
    assert 0 < rows.select(order_minhash.likeness(F.col("a"), F.col("b"))).first()[0] < 0.7


def test_fingerprints_of_odd_texts(odd):
    rows = odd.select("text", order_minhash.fingerprint(F.col("text")).alias("f")).collect()
    assert all(bool(r.f) == bool((r.text or "").strip()) for r in rows)


def test_bpe_equals_tiktoken():
    ranks = byte_bpe.read_ranks(RANKS)
    encoder, decoder = byte_bpe.Encoder(ranks), byte_bpe.Decoder(ranks)
    public = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(2)
    parts = [" ", "  ", "\n", "\x1c", "\x85", "é", "'ll", "don't", "1234", "漢字", "🙂", "the", "ing", "!!", "\x00", "<|endoftext|>"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(2000)]
    for text in [*texts, "ab" * 9000, "a" * 9000, *(t for _, t in ODD if t)]:
        ids = np.frombuffer(encoder.encode(text), "i4").tolist()
        assert ids == public.encode_ordinary(text)
        assert decoder.decode(ids) == text == "".join(decoder.stream(ids))
    half = public.encode_ordinary("🙂")[:1]
    assert decoder.decode(half) == "�"


def test_short_new_pieces_are_merged_side_by_side(monkeypatch):
    ranks = byte_bpe.read_ranks(RANKS)
    encoder, alone = byte_bpe.Encoder(ranks), []
    one_by_one = encoder.encode_piece
    monkeypatch.setattr(encoder, "encode_piece", lambda piece: alone.append(piece) or one_by_one(piece))
    public = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choice("aeinorsth漢") for _ in range(rng.randrange(1, 45))) for _ in range(50)) for _ in range(100)]
    assert [np.frombuffer(ids, "i4").tolist() for ids in encoder.encode_all(texts)] == [public.encode_ordinary(t) for t in texts]
    assert all(piece in ranks or len(piece) > byte_bpe._SHORT for piece in alone)


def test_encode_and_decode_a_table(odd):
    back = byte_bpe.decode_ids(byte_bpe.encode_texts(odd, "text", RANKS, "tokens"), "tokens", RANKS, "text")
    texts = lambda df: sorted(r[0] or "" for r in df.select("text").collect())
    assert texts(back) == texts(odd)


def test_threads_from_quotes(spark):
    # Messages made up for this test.
    mail = [(1, 10, "Shall we meet?"), (2, 20, "Yes.\n\nAnn wrote:\n> Shall we  meet?"),
            (3, 30, "Where?\nBo wrote:\n> Yes.\n>\n> Ann wrote:\n> > Shall we meet?"),
            (4, 40, "Lost the middle\n> never sent\n>> Yes."), (5, 50, "Other"), (6, None, None), (7, 60, "Other\n> Other"), (7, 61, "late copy")]
    got = quote_threads.rebuild_threads(spark.createDataFrame(mail, "id bigint, at bigint, text string"), "id", "at", "text")
    rows = {r.id: (r.conversation_id, r.position, r.parent_id, r.depth, r.text) for r in got.collect()}
    assert rows == {
        1: (1, 1, None, 0, "Shall we meet?"), 2: (1, 2, 1, 1, "Yes."), 3: (1, 3, 2, 2, "Where?"), 4: (1, 4, 2, 2, "Lost the middle"),
        5: (5, 1, None, 0, "Other"), 6: (6, 1, None, 0, ""), 7: (5, 2, 5, 1, "Other")}


def test_partial_quotes_find_the_message(spark, monkeypatch):
    # Messages made up for this test; with COMMON at 2 the greeting is a common piece.
    monkeypatch.setattr(quote_threads, "COMMON", 2)
    mail = ["Hi all,\nthe plan is ready.\n\nPlease read the second part\nuntil Monday.\nAnn", "Hi all,\nlunch is at noon.\nBo",
            "Hi all,\nthe printer is broken.", "Done.\n> Please read the second part until Monday.\n> Ann", "Why?\n> the plan is ready.",
            "Good.\n> Hi all,\n> lunch is at noon.", "Who?\n> Hi all,\n> this was never sent to anybody here."]
    rows = spark.createDataFrame([(i, i, m) for i, m in enumerate(mail)], "id bigint, at bigint, text string")
    got = {r.id: r.parent_id for r in quote_threads.rebuild_threads(rows, "id", "at", "text").collect()}
    assert got == {0: None, 1: None, 2: None, 3: 0, 4: 0, 5: 1, 6: None}


def test_a_quote_of_common_lines_leads_to_who_said_them_together(spark, monkeypatch):
    # Messages made up for this test: both lines are common, but only message 3 has them together.
    monkeypatch.setattr(quote_threads, "COMMON", 2)
    said = {1: "hello all", 2: "see below", 3: "intro three\nhello all\nsee below\nmore", 4: "hello all", 5: "see below", 6: "hello all", 7: "see below"}
    rows = [*said.items(), (8, "> hello all\n> see below\nyes")]
    mail = spark.createDataFrame([(i, i, t) for i, t in rows], "id bigint, at bigint, text string")
    got = {r.id: r for r in quote_threads.rebuild_threads(mail, "id", "at", "text").collect()}
    assert got[8].parent_id == 3 and len(got) == 8


def test_shards_are_even_and_keep_groups(spark):
    rng = random.Random(4)
    rows = [(i, i % 900 if i < 3000 else -1, rng.randrange(20, 400)) for i in range(6000)]
    df = spark.createDataFrame(rows, "id bigint, g bigint, size bigint")
    got = sharding.assign_shards(df, 10, F.col("size"), F.col("g"), F.col("id")).collect()
    sizes = np.bincount([r["shard"] for r in got], [r["size"] for r in got])
    assert len(got) == 6000 and len(sizes) == 10 and sizes.max() < 1.1 * sizes.mean() and sizes.min() > 0.9 * sizes.mean()
    homes = {}
    for r in got:
        homes.setdefault(r.g, set()).add(r["shard"])
    assert all(len(s) == 1 for g, s in homes.items() if g >= 0)
    for s in range(10):
        slots = sorted(r.slot for r in got if r["shard"] == s)
        assert slots == list(range(len(slots)))


def test_every_group_that_fits_in_a_shard_stays_whole(spark):
    rng = random.Random(8)
    sizes = [rng.randrange(1, 220) for _ in range(60)] + [1] * 4000 + [2500]
    rows = [(i, g, 10) for i, g in enumerate(g for g, n in enumerate(sizes) for _ in range(n))]
    df = spark.createDataFrame(rows, "id bigint, g bigint, size bigint")
    got = sharding.assign_shards(df, 12, F.col("size"), F.col("g"), F.col("id")).collect()
    homes, filled = {}, [0] * 12
    for r in got:
        homes.setdefault(r.g, set()).add(r["shard"])
        filled[r["shard"]] += 1
    assert len(got) == len(rows) and max(filled) < 1.1 * min(filled)
    assert {g for g, s in homes.items() if len(s) > 1} == {len(sizes) - 1}  # the one larger than a shard
    assert sorted((r["shard"], r.slot) for r in got) == [(s, i) for s, n in enumerate(filled) for i in range(n)]


def test_shards_of_odd_tables(odd):
    got = sharding.assign_shards(odd, 3, F.octet_length("text"), F.col("text"), F.col("doc_id")).collect()
    assert len(got) == odd.count() and {r["shard"] for r in got} <= {0, 1, 2}


def test_packing_plan_is_tight():
    rng = random.Random(6)
    for _ in range(60):
        capacity = rng.randrange(5, 60)
        counts = {rng.randrange(1, capacity + 1): rng.randrange(1, 40) for _ in range(rng.randrange(1, 15))}
        filled, placed = {}, {}
        for p in packing.plan_packing(counts, capacity):
            assert p.first_rank == placed.get(p.length, 0)
            placed[p.length] = p.first_rank + p.each * p.sequences
            for s in range(p.first_sequence, p.first_sequence + p.sequences):
                assert filled.get(s, 0) == p.offset
                filled[s] = p.offset + p.each * p.length
        assert placed == counts and max(filled.values()) <= capacity


def fewest_bins(items, capacity, bins=()):
    """By trying every place of every item."""
    if not items:
        return len(bins)
    options = {b: i for i, b in enumerate(bins) if b + items[0] <= capacity}
    tried = [fewest_bins(items[1:], capacity, (*bins[:i], b + items[0], *bins[i + 1 :])) for b, i in options.items()]
    return min([*tried, fewest_bins(items[1:], capacity, (*bins, items[0]))])


def test_packing_is_near_the_best():
    rng = random.Random(7)
    excess = 0
    for _ in range(150):
        items = [rng.randrange(1, 21) for _ in range(rng.randrange(1, 8))]
        plan = packing.plan_packing({k: items.count(k) for k in items}, 20)
        excess += max(p.first_sequence + p.sequences for p in plan) - fewest_bins(items, 20)
    assert excess <= 1


def test_packed_tokens_are_those_of_the_tokenizer(odd):
    pieces = packing.token_pieces(odd.where("doc_id is not null").distinct(), "doc_id", "text", WORDS, 512)
    rows = packing.pack(pieces, capacity=512).collect()
    tokenizer = Tokenizer.from_file(WORDS)
    tokenizer.encode_special_tokens = True
    for doc, text in {d: t for d, t in ODD if d is not None}.items() if rows else ():
        own = sorted((r.piece, r.start, bytes(r.ids)) for r in rows if r.doc_id == doc)
        ids = np.frombuffer(b"".join(b for _, _, b in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert all(e <= 512 for e in ends.values())


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(search, "SEGMENT_DOCS", 150)
    rng = random.Random(8)
    texts = {i: [f"w{int(rng.paretovariate(0.6)) % 500}" for _ in range(rng.randrange(0, 60))] for i in range(600)}
    texts[601] = texts[600] = texts[20]
    docs = table(spark, [(i, " ".join(w)) for i, w in texts.items()] + [(700, None), (None, "w1")])
    got = search.top_k(docs, docs.where("doc_id % 20 = 0"), "doc_id", "text", 10).collect()
    n, average = len(texts) + 1, sum(map(len, texts.values())) / (len(texts) + 1)
    df = {w: sum(w in t for t in map(set, texts.values())) for w in {w for t in texts.values() for w in t}}
    for q in range(0, 601, 20):
        scores = {}
        for i, words in texts.items():
            for w in set(texts[q]).intersection(words):
                tf = words.count(w)
                part = tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(words) / average))
                scores[i] = scores.get(i, 0) + np.log(1 + (n - df[w] + 0.5) / (df[w] + 0.5)) * part
        best = sorted(scores.items(), key=lambda s: (-round(s[1], 4), s[0]))[:10]
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert np.allclose([r.score for r in mine], [s for _, s in best], atol=1e-3)
        assert {r.doc_id for r in mine if r.score > best[-1][1] + 1e-3} == {i for i, s in best if s > best[-1][1] + 1e-3} if best else not mine


def invented(rng, syllables, n=60):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randrange(1, 4))) for _ in range(n))


def test_search_of_a_long_segment_is_exact():
    """Far more documents than are scored at once, many of them equal: ranks and scores are exact."""
    rng = np.random.default_rng(7)
    common = np.minimum(rng.zipf(1.3, (900, 30)), 400)
    common[600:] = common[:300]
    ids = rng.permutation(5000)[:900]
    counts = np.stack([np.bincount(row, minlength=401) for row in common])
    vocabulary = {str(word): word for word in range(401)}
    row = search._segment(ids.tolist(), list(common), vocabulary)
    names = search._term_ids(list(vocabulary))
    asked = range(0, 900, 9)
    queries = search._Queries(ids[asked], [np.sort(names[np.flatnonzero(counts[i])]) for i in asked])
    seen = dict(zip(names.tolist(), (counts > 0).sum(axis=0)))
    found_in = np.array([seen[t] for t in queries.terms.tolist()])
    queries.idf = search._rounded(np.log(1 + (900 - found_in + 0.5) / (found_in + 0.5)))
    best = search._Best(len(asked), 10)
    search._search_segment(row, queries, 30.0, best)

    idf = dict(zip(queries.terms.tolist(), queries.idf))
    weight = search._rounded(counts * (search.K1 + 1) / (counts + search.K1)) * [idf.get(t, 0.0) for t in names.tolist()]
    for at, i in enumerate(asked):
        score = weight @ (counts[i] > 0)
        order = [j for j in np.lexsort((ids, -score)) if score[j] > 0][:10]
        own = best.query == at
        assert best.doc[own].tolist() == ids[order].tolist()
        assert best.score[own].tolist() == score[order].tolist()


def test_languages_of_held_out_texts(spark):
    rng = random.Random(9)
    kinds = {"aa": ["the", "ing", "er", "on"], "bb": ["sch", "ung", "ä", "ei"], "cc": ["eau", "é", "qu", "oi"]}
    rows = [(i, invented(rng, kinds[k], rng.randrange(3, 80)), k) for i, k in enumerate(list(kinds) * 200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    unseen = language_id.part_of(F.col("doc_id")) == 2
    model = language_id.train(docs.where(~unseen), "doc_id", "text", "lang")
    got = language_id.predict(docs.where(unseen), "text", model).collect()
    assert np.mean([r.lang == r.lang_pred for r in got]) > 0.98 and all(0 <= r.score <= 1 for r in got)
    assert model.predict(None) == model.predict("12 !") == ("und", 0.0)


def test_only_letters_tell_a_language():
    assert language_id.gram_counts("🙂🎉 12 \ud83d") is None
    assert language_id.gram_counts("𐐷𐑌") is not None  # Deseret letters
    assert (language_id.gram_counts("one 🙂 two") == language_id.gram_counts("one two")).all()


def test_rare_classes_stay_in_a_small_sample(spark):
    # Texts made up for this test; one in 300 is in the rare language and toxic ("zorg" stands for an insult).
    rng = random.Random(12)
    rows = [(i, invented(rng, ["eau", "qu"] if i % 300 == 0 else ["the", "ing"], 20) + " zorg" * (i % 300 == 0),
             "rare" if i % 300 == 0 else "common", int(i % 300 == 0)) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int")
    model = language_id.train(docs, "doc_id", "text", "lang", training_docs=100)
    assert model.predict(invented(rng, ["eau", "qu"]))[0] == "rare" and model.predict(invented(rng, ["the", "ing"]))[0] == "common"
    chain = toxicity.train(docs, "doc_id", "text", ["toxic"], training_docs=100)
    scored = toxicity.predict(docs, "text", chain).collect()
    assert min(r.toxic_score for r in scored if r.toxic) > max(r.toxic_score for r in scored if not r.toxic)


def test_foreign_texts_have_no_known_language(spark):
    # Texts made up for this test, in two languages that are taught and one that isn't.
    rng = random.Random(13)
    kinds = {"aa": ["the", "ing", "er", "on"], "bb": ["sch", "ung", "ä", "ei"]}
    rows = [(i, invented(rng, kinds[k], rng.randrange(10, 80)), k) for i, k in enumerate(list(kinds) * 300)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), "doc_id", "text", "lang")
    assert {model.predict(invented(rng, ["zko", "vy", "pła", "dw"]), known_only=True)[0] for _ in range(50)} == {"und"}
    known = [model.predict(invented(rng, kinds[k]), known_only=True)[0] == k for k in list(kinds) * 100]
    assert np.mean(known) > 0.98


def test_nothing_to_learn_from(odd):
    nothing = odd.withColumn("lang", F.lit(None).cast("string"))
    model = language_id.train(nothing, "doc_id", "text", "lang")
    assert {r.lang_pred for r in language_id.predict(odd, "text", model).collect()} <= {"und"}
    chain = toxicity.train(odd.withColumn("toxic", F.lit(None).cast("int")), "doc_id", "text", ["toxic"])
    assert toxicity.predict(odd, "text", chain).count() == odd.count()


def test_scoring_can_keep_the_text(odd):
    chain = toxicity.train(odd.withColumn("toxic", F.lit(None).cast("int")), "doc_id", "text", ["toxic"])
    scored = toxicity.predict(odd, "text", chain, keep_text=True)
    assert scored.columns == [*odd.columns, "toxic_score"] and scored.drop("toxic_score").exceptAll(odd).isEmpty()


def test_forgotten_words_are_encoded_alike(monkeypatch):
    texts = [f"word{i % 7} other{i} Größe".encode() for i in range(40)]
    expected = [packing.WordEncoder(jobs.tokenizer_file("word_bpe_49k.json")).encode(t) for t in texts]
    monkeypatch.setattr(packing, "_CACHE_WORDS", 5)
    encoder = packing.WordEncoder(jobs.tokenizer_file("word_bpe_49k.json"))
    assert [encoder.encode(t) for t in texts] == expected


def test_new_words_are_encoded_together(monkeypatch):
    rng = random.Random(12)
    signs = ["abcdethein", "'s't!?.,-", "0129", "ÉöÖßİΣς", "e\u0301\u0327", "漢字カ", "\u00a0\u0085\u3000", "\x00\x1c\x1f", "😀🏽", " \n\t\r", "</w>"]
    # Made-up texts of odd characters, and words too long to be merged with others.
    texts = ["".join(rng.choice(rng.choice(signs)) for _ in range(rng.randrange(60))) for _ in range(2000)] + [None, "aé" * 400 + " b"]
    tokenizer = Tokenizer.from_file(WORDS)
    tokenizer.encode_special_tokens = True
    expected = [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    encoder, calls = packing.WordEncoder(WORDS), []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda words: calls.append(len(words)) or learn(words))
    assert encoder.encode_all(pa.array(texts)[1:]) == expected[1:] and len(calls) == 1


def test_long_texts_reach_python_in_small_batches(spark, monkeypatch):
    key, pack, seen = "spark.sql.execution.arrow.maxBytesPerBatch", packing.pack, []
    before = spark.conf.get(key)
    monkeypatch.setattr(packing, "pack", lambda pieces: seen.append(spark.conf.get(key)) or pack(pieces))
    assert jobs.pack_texts(table(spark, ODD)).count() == len(ODD) + 4  # one text has 20,001 tokens
    assert seen == ["4m"] and spark.conf.get(key) == before


def test_pipeline_stages_score_texts_in_small_batches(spark, monkeypatch):
    key, save, seen = "spark.sql.execution.arrow.maxBytesPerBatch", corpus_pipeline.saved_table, []
    before = spark.conf.get(key)
    monkeypatch.setattr(corpus_pipeline, "saved_table", lambda df, label: seen.append(spark.conf.get(key)) or save(df, label))
    docs = table(spark, [(i, "the cat sat on the mat") for i in range(20)])
    assert corpus_pipeline.known_language(spark, docs, "").count() == 20
    assert seen == ["4m"] and spark.conf.get(key) == before


def test_toxicity_of_unseen_texts(spark):
    rng = random.Random(10)
    rows = []
    for i in range(900):
        toxic, junk = i % 5 == 0, i % 4 == 0
        words = invented(rng, ["ba", "do", "ki", "lu", "me"], rng.randrange(5, 60)).split()
        # "zorg..." stands for insults and "$$$" for junk.
        words += ["zorg" + rng.choice(["a", "ist", "en"])] * toxic + ["free$$$offer"] * junk
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(junk), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, junk int, toxic int")
    chain = toxicity.train(docs.where("doc_id < 600"), "doc_id", "text", ["junk", "toxic"])
    got = toxicity.predict(docs.where("doc_id >= 600"), "text", chain).collect()
    assert np.mean([(r.toxic_score >= jobs.TOXIC_SCORE) == bool(r.toxic) for r in got]) > 0.98
