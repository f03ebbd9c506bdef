"""Operators on texts against the libraries, brute force and held-out rows; all texts are made up."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer, models

from eventlens.llm import byte_bpe, fingerprints, jobs, ngram_join, packing, pii, quality, substrings, toxicity, unigram
from eventlens.llm.texts import WordCache

WORDS = "the of and river stone cloud paper light green over under seven maps drift".split()


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Null, empty, blank, short, repeated, near-copied and long texts, with columns of clashing names."""
    pick = random.Random(4)
    long = " ".join(pick.choice(WORDS) + str(pick.randrange(60)) for _ in range(30_000))
    base = " ".join(pick.choice(WORDS) + pick.choice("abcdefgh") * 2 for _ in range(300))
    near = base.replace(base.split()[150], "other", 1)
    texts = [None, "", "   ", "one", base, base, near, "é漢字🙂 \n\t x", long, "Start " + base[200:900] + " end", "a@b.cc 10.1.2.3"]
    return spark.createDataFrame([(i, t, "x", 1.0) for i, t in enumerate(texts)], "doc_id long, text string, kept string, n double")


def texts_of(rows):
    return {r.doc_id: r.text or "" for r in rows.select("doc_id", "text").collect()}


def test_byte_tokens_equal_the_library_and_decode(spark, odd_rows):
    ranks = jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    codec = byte_bpe.BytePairCodec(ranks)
    names = {t.encode("latin-1"): r for t, r in codec.ranks.items()}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=names, special_tokens={})
    pick = random.Random(1)
    for _ in range(3000):
        text = "".join(pick.choices(" \n\t\x1c\x85\xa0abcABC'srté漢字019²!?…🙂", k=pick.randrange(14)))
        assert np.frombuffer(codec.encode(text), np.int32).tolist() == library.encode_ordinary(text)
    encoded = odd_rows.select("doc_id", byte_bpe.encode("text", ranks).alias("ids"))
    found = encoded.select("doc_id", "ids", byte_bpe.decode("ids", ranks).alias("back")).collect()
    texts = texts_of(odd_rows)
    for row in found:
        assert row.ids == library.encode_ordinary(texts[row.doc_id])
        assert bytes(row.back).decode() == texts[row.doc_id]
    both = odd_rows.select("doc_id", byte_bpe.round_trip("text", ranks).alias("c")).select("doc_id", "c.*").collect()
    assert [(r.doc_id, r.ids, r.decoded) for r in both] == [(r.doc_id, r.ids, r.back) for r in found]


def test_word_cache_keeps_frequent_words():
    computed = []
    cache = WordCache(lambda word: computed.append(word) or len(word), limit=4)
    for i in range(50):
        assert (cache["often"], cache[f"once{i}"]) == (5, len(f"once{i}"))
        assert len(cache) + len(cache.older) <= 8
    assert computed.count("often") == 1


def test_unigram_counts_equal_the_library():
    vocabulary = unigram.piece_scores(jobs.tokenizer_file("piece_bpe_32k.model"))
    counter = unigram.UnigramCounter(vocabulary)
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], 0, False))
    pick = random.Random(2)
    for _ in range(500):
        text = "".join(pick.choices("abcdeinrst  é漢🙂.", k=pick.randrange(1, 30)))
        assert counter.count(text) == len(library.encode(unigram.SPACE + text.replace(" ", unigram.SPACE)).ids)
    assert counter.count("") == 0


def test_packing_holds_every_id_once(odd_rows):
    definition = jobs.tokenizer_file("word_bpe_49k.json").decode()
    library = Tokenizer.from_str(definition)
    rows = packing.pack_documents(odd_rows, definition, window=256, tokens_at_once=5000).collect()
    by_document, by_sequence = {}, {}
    for r in rows:
        by_document.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for key, text in texts_of(odd_rows).items():
        pieces = sorted(by_document[key], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.tokens for r in pieces), "<u4").tolist()
        assert ids == [*library.encode(text, add_special_tokens=False).ids, 1]
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces[:-1])]).tolist()
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == np.cumsum([0, *(r.length for r in pieces[:-1])]).tolist()
        assert sum(r.length for r in pieces) <= 256
    assert packing.pack_documents(odd_rows.limit(0), definition).count() == 0


def test_fingerprints_estimate_the_shared_shingles():
    maker = fingerprints.Fingerprinter()
    pick = random.Random(3)
    words = [str(pick.random()) for _ in range(1000)]
    one, two = " ".join(words), " ".join(words[:750] + [str(pick.random()) for _ in range(250)])
    a, b, c = (m & np.uint64(15) for m in maker.minima([one, two, one]))
    assert (a == c).all()
    assert abs(((a == b).mean() - 1 / 16) * 16 / 15 - 746 / 1246) < 0.1
    assert len(maker.packed(["", "one", "one two"])) == 3


def test_next_row_wraps_around(spark, odd_rows):
    rows = fingerprints.with_next(odd_rows.select("doc_id", "text"), "doc_id", ["text"]).collect()
    texts = {r.doc_id: r.text for r in odd_rows.collect()}
    assert {r.doc_id: r.next_text for r in rows} == {i: texts[(i + 1) % len(texts)] for i in texts}


def test_toxic_runs_are_the_maximal_segments():
    pick = random.Random(5)
    for _ in range(300):
        scores = [pick.choice([-1.0, -1.0, -1.0, 2.0, 1.5]) for _ in range(12)]
        found = toxicity.segments([(i, s) for i, s in enumerate(scores) if s > 0], 1.0)
        best, rest = [], [(0, len(scores))]
        while rest:  # the definition: take the best run, then go on beside it
            a, b = rest.pop()
            runs = [(sum(scores[i:j]), i - j, -i, i, j) for i in range(a, b) for j in range(i + 1, b + 1)]
            if runs and max(runs)[0] > 0:
                # of equal runs the shortest counts
                total, _, _, i, j = max(runs)
                best.append((i, j - 1, total))
                rest += [(a, i), (j, b)]
        assert sum(s for *_, s in found) == pytest.approx(sum(s for *_, s in best))


class Counted(float):
    """A score that counts how often sums with it are compared."""

    steps = 0

    def __add__(self, other):
        return Counted(float(self) + float(other))

    __radd__ = __add__

    def __sub__(self, other):
        return Counted(float(self) - float(other))

    def __ge__(self, other):
        Counted.steps += 1
        return float(self) >= float(other)


def test_sparse_hits_take_linear_time():
    steps = []
    for hits in (1000, 2000):
        for gap in (9, 1):
            Counted.steps = 0
            toxicity.segments([(i * gap, Counted(1 + i % 3)) for i in range(hits)], 0.4)
            steps.append(Counted.steps)
    assert steps[2] <= 2.1 * steps[0] and steps[3] <= 2.1 * steps[1]


def test_long_pieces_are_encoded_in_linear_time():
    codec = byte_bpe.BytePairCodec(jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    automaton, read = codec.automaton, []

    class Reader:
        def longest_prefix(self, text):
            read.append(len(text))
            return automaton.longest_prefix(text)

    codec.automaton, pick, sizes = Reader(), random.Random(3), []
    piece = "".join(pick.choices("abcdeinorst", k=40_000))
    for size in (20_000, 40_000):
        read.clear()
        assert "".join(codec.tokens(piece[:size])) == piece[:size]
        sizes.append(sum(read))
    assert sizes[1] <= 2.2 * sizes[0]


def test_classifiers_learn_from_labels(spark):
    pick = random.Random(6)
    rows = []
    for i in range(400):
        bad = i % 3 == 0
        words = [pick.choice(WORDS) + pick.choice("abcdefgh") for _ in range(60)]
        if bad:
            words[20:24] = ["blarg", "blargish", "snurf", "snurfed"]
            words = [w + "***" for w in words] if i % 2 else words
        rows.append((i, " ".join(words), int(bad), int(not (bad and i % 2))))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    learn, held = table.filter("doc_id % 4 != 0"), table.filter("doc_id % 4 = 0")
    model = toxicity.fit(table, learn.select("doc_id", "toxic"))
    found = held.select("toxic", toxicity.score("text", model)["score"].alias("s")).collect()
    assert all((r.s > 0.5) == bool(r.toxic) for r in found)
    model = quality.fit(table, learn.select("doc_id", "quality"))
    found = held.select("quality", quality.score("text", model).alias("s")).collect()
    assert np.mean([(r.s > 0.5) == bool(r.quality) for r in found]) > 0.95


def test_scores_of_odd_texts(spark, odd_rows):
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert odd_rows.select(toxicity.score("text", toxicity.fit(odd_rows, none))["score"].alias("s")).filter("s between 0 and 1").count() == 11
    assert odd_rows.select(quality.score("text", quality.fit(odd_rows, none)).alias("s")).filter("s = 0.5").count() == 11


def test_plain_personal_data():
    text = "x a.b@c.example.com, 300.1.2.3 10.20.30.40, then 4539578763621486 or +1 (499) 555-6503."
    found = [(pii.KINDS[k], text[a:b]) for a, k, b in pii.plain_spans(text)]
    assert found == [
        ("email", "a.b@c.example.com"), ("ip", "10.20.30.40"), ("card", "4539578763621486"), ("phone", "+1 (499) 555-6503")
    ]
    assert pii.plain_spans("") == []


def test_tagger_slopes_and_learning():
    random_ = np.random.default_rng(1)
    tagger = pii.Tagger(hidden=4)
    windows, tags = random_.integers(0, 20, (3, 6)), random_.integers(0, 5, (3, 6))
    _, slopes = tagger.slopes(windows, tags)
    for name, weight in tagger.weights.items():
        place = tuple(random_.integers(0, n) for n in weight.shape)
        if name.endswith("_in"):
            place = (windows[0, 2], place[1])
        before, losses = weight[place], []
        for step in (1e-5, -1e-5):
            weight[place] = before + step
            losses.append(tagger.slopes(windows, tags)[0])
        weight[place] = before
        assert (losses[0] - losses[1]) / 2e-5 == pytest.approx(slopes[name][place], abs=1e-6)
    # Made-up numbers: the tagger learns to find phones without their plus sign.
    pick = random.Random(7)

    def phone():
        return f"1 ({pick.randrange(200, 999)}) 555-{pick.randrange(1000, 9999)}"

    texts = [" ".join(pick.choices(WORDS, k=8)) + f" +{phone()} " + " ".join(pick.choices(WORDS, k=8)) for _ in range(200)]
    rows = [row for t in texts for row in pii.training_windows(t, random_)]
    tagger = pii.Tagger()
    tagger.train(np.array([r for r, _ in rows]), np.array([t for _, t in rows]))
    text = f"over the river {phone()} and under"
    assert [(k, plain) for (_, k, _), plain in pii.all_spans([text], tagger)[0]] == [(3, False)]


def test_tagger_finds_written_out_addresses_far_from_digits():
    # Made-up names and addresses.
    pick, random_ = random.Random(3), np.random.default_rng(3)

    def some_words():
        return " ".join(pick.choices(WORDS, k=25))

    def address():
        return f"{pick.choice(WORDS)}.{pick.choice(WORDS)}@{pick.choice(WORDS)}.com"

    rows = [row for _ in range(200) for row in pii.training_windows(f"{some_words()} {address()} {some_words()}", random_)]
    tagger = pii.Tagger()
    tagger.train(np.array([r for r, _ in rows]), np.array([t for _, t in rows]))
    before = some_words() + " "
    text = f"{before}jane.doe (at) example.com {some_words()}"
    found = pii.all_spans([text, some_words()], tagger)
    assert found == [[((len(before), 0, len(before) + len("jane.doe (at) example.com")), False)], []]


def test_texts_full_of_addresses_teach_disguised_forms_too():
    # Made-up addresses.
    text = " ".join(f"{word}.{i}@example.com" for i, word in enumerate(WORDS * 9))
    rows = pii.training_windows(text, np.random.default_rng(4), 12)
    tagged = [set(chars[tags == 1].tolist()) for chars, tags in rows]
    assert len(rows) == 12
    assert any(pii.AT in shapes for shapes in tagged)
    assert any(pii.AT not in shapes and pii.MARKS.index("@") in shapes for shapes in tagged)


def test_passages_of_earlier_documents_go(odd_rows):
    found = {r.doc_id: r for r in substrings.without_repeats(odd_rows, carried=("kept", "n")).collect()}
    seen: set[bytes] = set()
    for key, text in sorted(texts_of(odd_rows).items()):
        data = text.encode()
        strings = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for i, s in enumerate(strings):
            gone[i : i + 50] |= s in seen
        seen.update(strings)
        assert bytes(found[key].kept) == bytes(np.frombuffer(data, np.uint8)[~gone])
        assert (found[key].n_bytes, found[key].n_removed, found[key].rest.kept) == (len(data), gone.sum(), "x")


def test_different_text_beside_a_shared_passage_stays(spark):
    # Made-up letters, chosen so that half of each stretch's 64-bit hash is equal.
    passage = "the ferry leaves the northern pier at dawn and returns before the tide"
    rows = spark.createDataFrame([(1, "ohxwfmcflckv" + passage), (2, "gdksrfeaewaf" + passage)], "doc_id long, text string")
    kept = {r.doc_id: bytes(r.kept).decode() for r in substrings.without_repeats(rows).collect()}
    assert kept == {1: "ohxwfmcflckv" + passage, 2: "gdksrfeaewaf"}


@pytest.mark.parametrize("percent", [50, 80, 85])
def test_similar_sets_link(spark, percent):
    pick = random.Random(percent)
    texts = [" ".join(pick.choices(WORDS[:9], k=pick.randrange(0, 40))) for _ in range(40)]
    for text in list(texts):  # near copies with a few words changed
        words = text.split()
        for _ in range(pick.randrange(4)):
            if words:
                words[pick.randrange(len(words))] = pick.choice(WORDS)
        texts.append(" ".join(words))
    rows = spark.createDataFrame(list(enumerate([None, *texts])), "doc_id long, text string")
    sets = [set()] + [{tuple(w[i : i + 2]) for i in range(max(1, len(w) - 1))} if (w := t.split()) else set() for t in texts]
    least = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
    found = ngram_join.similar_groups(rows, size=2, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), least[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("percent", [50, 80, 95])
def test_similar_sets_share_a_digest_that_neither_leaves_out(percent):
    pick, sets = np.random.default_rng(percent), []
    common = pick.integers(0, 2**64, 60, np.uint64)  # a passage that all sets hold
    for size in (1, 2, 5, 30, 400, 2000):
        base = np.append(pick.integers(0, 2**64, size, np.uint64), common[: size // 2])
        sets += [np.unique(np.append(base[int(len(base) * cut) :], pick.integers(0, 2**64, new, np.uint64)))
                 for cut in (0, 0.05, 0.1, 0.18) for new in (0, 1, size // 20)]
    starts = np.cumsum([0, *map(len, sets)])
    digests = ngram_join.Ranges(percent, 1 << 31).digests(np.concatenate(sets), starts)
    number = Counter(int(d) for classes in digests for _, own in classes for d in own)
    kept = [{d for spare, own in classes for d in sorted(map(int, own), key=lambda d: (-number[d], d))[spare:]} for classes in digests]
    near = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
            if 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b))]
    assert near and all(kept[i] & kept[j] for i, j in near)


def test_digest_columns(spark, sf001):
    row = jobs.byte_tokens(spark, sf001).orderBy("doc_id").first()
    text = spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").first().text
    assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert os.path.exists(os.environ["TOKENIZER_DIR"])


def test_joined_sets_are_connected_as_by_brute_force():
    random = np.random.default_rng(1)
    bases = [random.choice(200, size, replace=False) for size in (1, 9, 25, 40)]
    sets = [np.unique(np.append(bases[i % 4], random.integers(0, 200, i % 5))).astype(np.uint64) for i in range(60)]
    similar = [
        (i, j) for i in range(60) for j in range(i)
        if 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))
    ]

    def groups(links):
        group = list(range(60))
        for a, b in links:
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
        return group

    assert similar and groups(ngram_join.joined(np.arange(60), sets, np.zeros(60), 80)) == groups(similar)


def test_repeats_are_sought_in_parts(spark, monkeypatch):
    """No step holds more than a part of the repeated stretches at once."""
    passage = " ".join(f"word{n * n}" for n in range(2000))
    rows = spark.createDataFrame([(1, passage), (2, passage)], "doc_id long, text string")
    sizes, settled = [], substrings.settled

    def counted(frame):
        sizes.append((done := settled(frame)).count())
        return done

    monkeypatch.setattr(substrings, "settled", counted)
    found = {r.doc_id: r.n_removed for r in substrings.without_repeats(rows).collect()}
    assert found == {1: 0, 2: len(passage)}
    assert max(sizes) < 0.75 * sum(sizes)
