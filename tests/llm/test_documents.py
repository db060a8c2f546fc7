"""Operators on documents against brute force, on rows made up for the tests."""

import os
import random
import re
import time
from collections import Counter, defaultdict
from itertools import product
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodscope.llm import (
    byte_pairs,
    language,
    quality,
    samples,
    sharding,
    simhash,
    substrings,
    token_counts,
    toxicity,
)
from moodscope.llm.components import connected_components

SCHEMA = "doc_id long, text string, words int, link string, bits string, shard int, score string, lang string"
find_words = re.compile(r"[^\x20\x09-\x0D]+").findall


def passage(seed, size=30):
    random.seed(seed)
    return " ".join(random.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa".split()) + str(random.randrange(50))
                    for _ in range(size))


TEXTS = [
    None, "", " \n\t", "one", "one two", passage(1), passage(1), passage(2) + "\n" + passage(1),
    passage(3) + " " + passage(2, 20), "same same same same same same same same same same same same same same",
    "é漢字 🎉 ñandú x\x0b", passage(4, 3000), passage(4, 3000) + " end", "###" * 40, "<|im_end|> 1d10t",
]


@pytest.fixture(scope="module")
def documents(spark):
    """Odd texts, with further columns whose names operators use inside."""
    rows = [(i, text, 1, "x", "x", 1, "x", "en") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_token_counts_are_the_librarys(documents):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoder = SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        rows = token_counts.token_counts(documents, file.read()).collect()
    expected = {i: (len((t or "").encode()), len(encoder.encode(t or ""))) for i, t in enumerate(TEXTS)}
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows} == expected
    for text in ("a b " * 50, "a  b\n c ▁ d" * 20, "x" * 99):
        assert sum(len(encoder.encode(piece)) for piece in token_counts.safe_pieces(text, 7)) == len(encoder.encode(text))


def test_byte_pairs_are_the_librarys_and_decode_to_the_text(documents):
    import base64

    import tiktoken
    from pyspark.sql import functions as F

    ranks = byte_pairs.read_ranks()
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    encoded = byte_pairs.encode_documents(documents, ranks)
    rows = encoded.withColumn("data", byte_pairs.decode(F.col("token_ids"), ranks)).collect()
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert row.token_ids == library.encode_ordinary(text)
        assert bytes(row.data) == text.encode()
    random.seed(5)
    encode = byte_pairs.encoder(ranks).encode
    for _ in range(500):
        text = "".join(random.choice("aab eé漢\n '1.,!🎉sStT=-") for _ in range(60))
        assert encode(text) == library.encode_ordinary(text)


def reachable(ids, linked):
    least = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            least[a] = min(least[b] for b in ids if b == a or linked(a, b))
    return least


def test_near_duplicates_are_the_components_of_close_fingerprints(documents):
    prints = {i: simhash.fingerprint(t or "") for i, t in enumerate(TEXTS)}
    expected = reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    rows = simhash.near_duplicates(documents).collect()
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert all(r.bits % 2**64 == prints[r.doc_id] for r in rows)


@pytest.mark.parametrize("crowd", [3, 1000])
def test_crowded_blocks_lose_no_link(spark, crowd):
    random.seed(7)
    centres = [random.getrandbits(63) for _ in range(3)]
    values = sorted({random.choice(centres) ^ 1 << random.randrange(63) ^ 1 << random.randrange(63) for _ in range(60)})
    expected = reachable(list(range(len(values))), lambda a, b: (values[a] ^ values[b]).bit_count() <= 2)
    prints = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "bits long, first long")
    found = connected_components(simhash.close_links(prints, 2, crowd), "a", "b").collect()
    found = {r.node: r.component for r in found}
    assert {i: found.get(i, i) for i in expected} == expected


def test_removed_words_are_those_of_earlier_windows(documents):
    first = {}
    words = {i: find_words(t or "") for i, t in enumerate(TEXTS)}
    for i, w in words.items():
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    rows = substrings.remove_repeated_passages(documents).collect()
    for row in rows:
        w = words[row.doc_id]
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < row.doc_id for j in range(13)}
        assert {k for f in row.factors for k in range(f.start, f.start + f.length)} == gone
        assert find_words(row.kept_text or "") == [x for k, x in enumerate(w) if k not in gone]
        assert gone or row.kept_text == TEXTS[row.doc_id]
        for f in row.factors:
            assert f.source < row.doc_id
            assert w[f.start : f.start + f.length] == words[f.source][f.place : f.place + f.length]
    assert len(rows) == len(TEXTS)


def test_factors_grow_as_long_as_one_document_goes_on(spark):
    a, b = [f"a{i}" for i in range(40)], [f"b{i}" for i in range(40)]
    texts = {1: a, 2: b, 3: ["x", *a[5:30], *b[10:25], "y"], 4: ["x", *a[20:30], *b[10:14], "z"], 5: a[:12]}
    rows = [(i, " ".join(words)) for i, words in texts.items()]
    # Id 4 comes twice, with different texts: each is judged by itself.
    documents = spark.createDataFrame([*rows, (4, " ".join(["q", "r", *b[:13]])), (4, None), rows[0]], "doc_id long, text string")
    found = sorted((r.doc_id, r.n_words, [tuple(f) for f in r.factors]) for r in substrings.remove_repeated_passages(documents).collect())
    assert found == [
        (1, 40, []), (1, 40, []), (2, 40, []),
        (3, 42, [(1, 25, 1, 5), (26, 15, 2, 10)]),
        (4, 0, []), (4, 15, [(2, 13, 2, 0)]),
        (4, 16, [(1, 14, 3, 16)]),  # across the boundary of the copies that id 3 is made of
        (5, 12, []),
    ]


def test_large_groups_are_numbered_in_buckets_of_their_own(spark):
    rows = [(i, i % 2, 0, 7 if i < 40 else None, 40 if i < 40 else None, 1) for i in range(60)]
    rows = spark.createDataFrame(rows, "node long, shard int, leave int, link long, members long, text_hash long")
    slots = defaultdict(list)
    for row in sharding.numbered(rows, "shard", "leave", 2, bucket_rows=6).collect():
        slots[row.shard, row.link].append(row.slot)
    for shard in (0, 1):
        linked = sorted(slots[shard, 7])
        assert linked == list(range(linked[0], linked[0] + 20))
        assert sorted(linked + slots[shard, None]) == list(range(30))


def test_every_letter_of_text_without_blanks_counts():
    # Two made-up languages that differ in the middle of their long words alone.
    random.seed(8)
    rows = [(name, "".join(random.choices("xyz", k=40)) + "".join(random.choices(letters, k=60)) + "".join(random.choices("xyz", k=40)))
            for name, letters in (("a", "klm"), ("b", "rst")) for _ in range(30)]
    model = language.fit(rows[:20] + rows[30:50])
    scores = language.WordScores(model)
    for name, text in rows[20:30] + rows[50:]:
        owner, found = language.label_words([text], scores)
        assert len(owner) == 3 and model.languages[found.sum(axis=0).argmax()] == name


def test_first_rows_of_each_key(spark):
    rows = [(key, random.random(), i) for i in range(900) for key in ("a", "b" if i % 9 == 0 else "a")]
    table = spark.createDataFrame(rows, "key string, size double, id int")
    found = samples.first_of_each(table, "key", [F.desc("size"), F.col("id")], 20, spread_by="id").collect()
    expected = [row for key in "ab" for row in sorted((r for r in rows if r[0] == key), key=lambda row: (-row[1], row[2]))[:20]]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_shards_are_even_and_keep_copies_together(spark):
    texts = [passage(i % 70) for i in range(200)] + ["hot"] * 100 + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.balanced_shards(docs, shards=5).collect()
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
        assert (row.size, row.text_crc32) == (len((texts[row.doc_id] or "").encode()) + 8, crc32((texts[row.doc_id] or "").encode()))
    assert len(rows) == len(texts) and len(slots) == 5
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    shards = defaultdict(Counter)
    for row in rows:
        shards[texts[row.doc_id] or ""][row.shard] += 1
    assert sum(len(c) == 1 for c in shards.values()) > 0.8 * len(shards)


def test_several_large_groups_stay_whole_while_shards_have_room(spark):
    texts = [f"copy {i % 20}" for i in range(1200)] + [f"single {i}" for i in range(772)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    shards = defaultdict(set)
    for row in sharding.balanced_shards(docs).collect():
        shards[texts[row.doc_id]].add(row.shard)
    assert [len(found) for found in shards.values()] == [1] * 792


def test_groups_move_to_where_most_of_their_members_are(spark, monkeypatch):
    # One shard per document to begin with; a group that fits is never placed by size alone.
    monkeypatch.setattr(sharding, "deal_out", lambda groups, room: [] if not groups else pytest.fail("dealt out"))
    texts = [f"copy {i % 40}" for i in range(240)] + [f"single {i}" for i in range(360)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    started = {row.doc_id: row.shard for row in docs.select("doc_id", F.pmod(F.xxhash64("doc_id", F.xxhash64("text")), F.lit(4)).alias("shard")).collect()}
    members, ends = defaultdict(Counter), defaultdict(set)
    for row in sharding.balanced_shards(docs, shards=4).collect():
        if "copy" in texts[row.doc_id]:
            members[texts[row.doc_id]][started[row.doc_id]] += 1
            ends[texts[row.doc_id]].add(row.shard)
    assert all(len(shards) == 1 for shards in ends.values())
    assert all(members[text][min(shards)] == max(members[text].values()) for text, shards in ends.items())


def test_small_groups_that_a_shard_refuses_are_offered_others(spark):
    # Groups of two, all of whose members start in the first of four shards.
    counts = spark.createDataFrame([(i, 2, 0, 2) for i in range(4000)], "link long, size long, shard int, n long")
    room, full, waiting, placed = [2000.0] * 4, set(), counts, Counter()
    for turn in range(3):
        calls = sharding.propagate(waiting, room, full, turn, large=2)
        placed.update(row.target for row in calls.where("admitted").collect())
        waiting = waiting.join(calls.where("not admitted").select("link"), "link", "left_semi")
    assert sum(placed.values()) > 3600 and max(placed.values()) < 1100


def test_quality_counts(documents):
    rows = quality.judge(documents, np.zeros(2 * quality.BUCKETS + 1)).collect()
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        w = find_words(text)
        runs = Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        covered = {k + j for k in range(len(w) - 4) if runs[tuple(w[k : k + 5])] > 1 for j in range(5)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert row.base_failed == (len(w) < 10 or 100 * len(covered) > 20 * len(w))
        assert not (row.base_failed and row.kept)


def test_quality_of_held_out_documents(spark, sf001):
    rows = quality.judge_documents(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").collect()
    judged = [r for r in rows if not r.base_failed]
    assert sum(r.kept == (r.quality == 1) for r in judged) >= 0.95 * len(judged)


def test_language_of_held_out_documents(spark, sf001):
    known = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = language.identify_document_languages(spark, sf001).join(known, "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)


def test_words_of_mixed_text_get_their_own_language(documents):
    # Made-up sentences in two languages.
    english = "the house of the king is near the river and the king was there with them"
    german = "das haus des königs ist nicht weit von der stadt und der könig war auch dort"
    model = language.fit([("en", english)] * 20 + [("de", german)] * 20)
    scores = language.WordScores(model)
    _, found = language.label_words(["the king was near the river und der könig ist nicht dort"], scores)
    assert found.argmax(axis=1).tolist() == [1] * 6 + [0] * 6
    rows = {r.doc_id: r for r in language.identify(documents, model).collect()}
    assert len(rows) == len(TEXTS)
    assert all((rows[i].lang_pred == "und") == (not any(map(str.isalpha, t or ""))) for i, t in enumerate(TEXTS))


def test_rare_languages_are_learned(spark):
    # Made-up sentences; one document in 1,000 is German.
    english, german = "the house of the king is near the river", "das haus des königs ist nicht weit von der stadt"
    rows = [(i, german if i % 1000 == 7 else english, "de" if i % 1000 == 7 else "en") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify(docs.where("lang = 'de'"), language.train(docs)).collect()
    assert [r.lang_pred for r in found] == ["de"] * 4
    assert ("en", "the") in language.common_words(docs, 1) and len(language.common_words(docs, 1)) == 2


def test_disguised_words_are_restored(spark):
    docs = spark.createDataFrame([("you are an idiot and a loser, what a stupid clown this person is",)] * 3 + [(None,), ("",)], "text string")
    model = toxicity.letter_model(docs)
    # Made-up disguises.
    for disguised, plain in {"1d10t": "idiot", "l0ser": "loser", "$tupid": "stupid", "clooooown": "clown", "i.d.i.o.t": "idiot"}.items():
        assert toxicity.restore(disguised, model) == plain
    assert "idiot" in toxicity.plain_words("such an i d i o t !", model, {})


def test_words_disguised_at_their_ends_or_stretched_are_restored(spark):
    docs = spark.createDataFrame([("you are an idiot and scum, what a stupid clown this is",)] * 3, "text string")
    model = toxicity.letter_model(docs)
    # Made-up disguises.
    for text, plain in {"$tupid": "stupid", '"$cum"': "scum", "!diot!!!": "idiot", "(lown": "clown", "stu" + "u" * 90 + "pid": "stupid",
                        "clown." * 12 + "1d10t": "idiot"}.items():
        assert any(word.endswith(plain) for word in toxicity.plain_words(f"such {text} there", model, {})), text
    assert toxicity.plain_words("(you, idiot) there!", model, {}) == {"you", "idiot", "there"}


def test_spaced_out_words_are_told_from_words_of_one_letter(spark):
    docs = spark.createDataFrame([("you are an idiot and scum, I say, what a stupid moron this is",)] * 3, "text string")
    model = toxicity.letter_model(docs)
    # Made-up disguises.
    for text, plain in {"you are a m o r o n": "moron", "such s c u m.": "scum", "m o r o n I am": "moron", "$ c u m!": "scum",
                        "y o u  m o r o n": "moron", '"i d 1 o t", he said': "idiot"}.items():
        assert plain in toxicity.plain_words(text, model, {}), text
    assert "cum" not in toxicity.plain_words("s c u m", model, {})


def test_lattices_give_the_most_likely_text():
    random.seed(11)
    model = np.log(np.random.default_rng(11).dirichlet(np.full(toxicity.LETTERS, 0.2), (toxicity.LETTERS,) * 2) + 1e-9).astype(np.float32)
    codes = toxicity.letter_codes()

    def likelihood(path):
        letters = [0, 0, *(int(codes[ord(letter)]) for letter, _ in path if letter), 0]
        return sum(noise for _, noise in path) + sum(float(model[a, b, c]) for a, b, c in zip(letters, letters[1:], letters[2:]))

    for _ in range(60):
        places = [[(letter, -random.random()) for letter in random.sample(["a", "b", "c", "é", " ", ""], random.randint(1, 3))] for _ in range(6)]
        found = toxicity.most_likely(places, model)
        best = max(product(*places), key=likelihood)
        assert found == "".join(letter for letter, _ in best)


def test_spaced_letters_take_linear_time():
    # Made up for the test: half a million single letters that end in a word.
    model = np.zeros((toxicity.LETTERS,) * 3, dtype=np.float32)
    start = time.monotonic()
    for text in ("a_" * 500_000 + "azz", "a " * 500_000 + "azz", "a_" * 500_000 + "a"):
        toxicity.plain_words(text, model, {})
    assert time.monotonic() - start < 30
    assert toxicity.spaced_out("so i d i o t! (a.b.c) x y zoo") == ["i d i o t", "a.b.c"]
    assert toxicity.spaced_out("a_b_cd a b") == []


def test_toxicity_of_held_out_documents(spark, sf001, documents):
    rows = toxicity.score_documents(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out").collect()
    toxic, clean = [[r.score for r in rows if r.toxic == label] for label in (1, 0)]
    wins = sum((t > c) + (t == c) / 2 for t in toxic for c in clean)
    assert wins >= 0.9 * len(toxic) * len(clean)
    unlabelled = spark.createDataFrame([], "doc_id long, label int")
    assert {r.score for r in toxicity.score(documents, unlabelled).collect()} == {0.5}
