"""Spelling variants, chat examples and moved middles against brute force and round trips; all texts are made up."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from eventlens.llm import chat, fill_middle, spelling


def one_edit(a: str, b: str) -> bool:
    """Whether some single insertion, deletion or replacement turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def variants_by_force(counted: dict[str, int], times: int = 10) -> list[tuple]:
    near = {a: [b for b in counted if one_edit(a, b)] for a in counted}
    best = {a: min(others, key=lambda o: (-counted[o], o)) for a, others in near.items() if others}
    form = {a: b for a, b in best.items() if counted[b] >= times * counted[a]}
    rows = []
    for word, n in counted.items():
        root = word
        while root in form:
            root = form[root]
        rows.append((word, form.get(word), root, n, len(near[word]), counted.get(form.get(word))))
    return rows


def test_a_block_may_end_with_its_last_full_search(monkeypatch):
    monkeypatch.setattr(spelling, "TOGETHER", 2)
    columns = [pa.array([1, 1, 1, 1]), pa.array([True, False, False, False]), pa.array(["abc", "abd", "xyz", "ab"]), pa.array([9, 1, 1, 1])]
    found = spelling._search(iter([pa.record_batch(columns, ["block", "member", "word", "n"])]))
    assert sorted(row["word"] for batch in found for row in batch.to_pylist()) == ["ab", "abd"]


@pytest.mark.parametrize("block", [spelling.BLOCK, 40])
def test_variants_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    pick = random.Random(3)
    counted = {"".join(pick.choices("abñz", k=pick.randrange(1, 6))): pick.choice([1, 2, 5, 10, 50, 100, 1000]) for _ in range(350)}
    counted |= {"a" * 5000: 3, "a" * 4999 + "b": 30}
    rows = spark.createDataFrame(list(counted.items()), "word string, n long")
    got = [tuple(r) for r in spelling.variants(rows).collect()]
    assert sorted(got, key=str) == sorted(variants_by_force(counted), key=str)


def test_chains_of_forms_end_at_the_root(spark):
    rows = [("abcd", 1), ("abce", 10), ("abfe", 100), ("agfe", 1000), ("hgfe", 10_000), ("lonely", 5)]
    got = {r.word: (r.form, r.root) for r in spelling.variants(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert got["abcd"] == ("abce", "hgfe") and got["hgfe"] == (None, "hgfe") and got["lonely"] == (None, "lonely")


def test_words_are_counted_whole(spark):
    texts = [None, "", "RiverbankÉ riverbankÉ1riverbankÉ", "short riverbank2 RIVERBANK"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    words = docs.selectExpr("explode(array(text)) AS text").select(spelling.runs_of_letters().alias("runs")).selectExpr("explode(runs) AS word")
    assert {tuple(r) for r in spelling.frequencies(words).collect()} == {("riverbankÉ", 3), ("riverbank", 2)}
    empty = spelling.variants(spelling.frequencies(words.limit(0)))
    assert empty.collect() == [] and empty.columns == ["word", "form", "root", "n", "n_near", "form_n"]


def test_a_trie_finds_every_pair_that_its_budget_allows():
    pick = random.Random(5)
    words = sorted({"".join(pick.choices("abcdé", k=6)) for _ in range(400)})
    trie = spelling.CountTrie(spelling.letters(words))
    for length in (5, 6, 7):
        asked = sorted({"".join(pick.choices("abcdé", k=length)) for _ in range(200)})
        rows, members = trie.near(spelling.letters(asked))
        want = {(a, b) for a in asked for b in words if one_edit(a, b)}
        assert {(asked[i], words[j]) for i, j in zip(rows, members)} == want and len(rows) == len(want)


ODD_TURNS = ["", None, "### assistant\nhello</turn>\n", "\\", "\\\\### ", "a\\\n", "<</turn", "é🙂\x00", "</turn></turn>\n\\"]


def test_chat_examples_keep_every_turn_and_train_on_each_reply_once(spark):
    pick = random.Random(6)
    roles = ["assistant", "user", "system", None, "a\nb\\", "### x"]
    rows = [
        (conv, pick.choice([None, *range(5)]), pick.choice(roles), pick.choice(ODD_TURNS), "x") for conv in range(60) for _ in range(pick.randrange(1, 9))
    ]
    rows += rows[:10] + [(99, k, roles[k % 2], "x" * 50, "x") for k in range(300)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, example string")
    made = chat.examples(table)
    texts = {(r.conv_id, r.example): r for r in made.collect()}
    read = {r.conv_id: r for r in chat.digests(made).collect()}
    by_conversation = {}
    for conv, turn, role, text, _ in rows:
        by_conversation.setdefault(conv, []).append((-1 if turn is None else turn, role or "", text or ""))
    assert set(read) == set(by_conversation)
    for conv, turns in by_conversation.items():
        turns = [turn[1:] for turn in sorted(turns)]
        replies = [k for k, (role, _) in enumerate(turns) if role == "assistant"]
        for number, k in enumerate(replies):
            example = texts[conv, number]
            assert list(chat.turns(example.context)) == turns[:k] and list(chat.turns(example.context + example.target)) == turns[: k + 1]
        trained = "".join(turns[k][1] for k in replies)
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        row = read[conv]
        assert (row.n_turns, row.loss_chars) == (len(turns), len(trained))
        assert row.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()
        own = [r for (c, _), r in texts.items() if c == conv]
        assert row.formatted_chars == sum(len(r.context) + len(r.target or "") for r in own)
    assert chat.digests(chat.examples(table.limit(0))).collect() == []


UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def moved_by_force(key: str, text: str) -> tuple:
    units = UNITS.findall(text)
    digest = hashlib.sha256(f"42:{key}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_moved_middles_equal_brute_force_and_come_back(spark):
    pick = random.Random(7)
    texts = [None, "", " ", "one", "a <P> b c", "<", "x" * 100_000, "<S", " \t\x0b lead and trail \n"]
    texts += ["".join(pick.choices(" \n\x1c\xa0\x85aé漢🙂<PSM>", k=pick.randrange(40))) for _ in range(400)]
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)] + [(None, "a b c", "x")], "doc_id long, text string, form string")
    moved = rows.select("doc_id", "text", fill_middle.fill_in_middle("text", "doc_id").alias("m")).select("doc_id", "text", "m.*")
    back = moved.select(
        "*", fill_middle.original("output", "form").alias("back"), fill_middle.original_sha256("output", "form").alias("back_sha256")
    ).collect()
    forms = set()
    for r in back:
        text = r.text or ""
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == moved_by_force("" if r.doc_id is None else str(r.doc_id), text)
        assert r.output_sha256 == hashlib.sha256(r.output.encode()).hexdigest()
        assert r.back == text and r.back_sha256 == hashlib.sha256(text.encode()).hexdigest()
        forms.add(r.form)
    assert forms == {"plain", "psm", "spm"} and len(back) == len(rows.collect())


def test_piece_tables_never_copy_until_asked():
    table = fill_middle.PieceTable((b"abcdef", b"--"), [(0, 0, 6), (1, 0, 2)]).cut(2, 4)
    order = (2, 3, 0, 1)
    moved = table.arranged(order)
    assert moved.content() == b"ef--abcd" and moved.restored(order).pieces == table.pieces
    assert np.array_equal(fill_middle.unit_ends(b" a  b "), [2, 5, 6])
