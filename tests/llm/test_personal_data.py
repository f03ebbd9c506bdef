"""Personal data against the plain expressions, and its operators in Spark; all texts and data are made up."""

import random
import re

from eventlens.llm import pii

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def checked(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value // 10 + value % 10
    return total % 10 == 0


def spans_by_expression(text: str) -> list[tuple[int, int, int]]:
    """Leftmost matches of each kind; those that fail their check are dropped."""
    found = [(m.start(), 0, m.end()) for m in EMAIL.finditer(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(int(part) <= 255 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        found += [(m.start(), 2, m.end())] * (12 <= len(digits) <= 19 and checked(digits))
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(found)


def test_plain_spans_equal_the_expressions():
    pick = random.Random(8)
    pieces = ["10.1.2.3", "1.2.3.4.5.6.7.8", "256.1.1.1", "4111 1111 1111 1111", "411111111111111", "+49 (30) 123-4567", "a@b.cc", "@", "x@y", ".", "+", "-", " ", "é", "7", "00"]
    for _ in range(4000):
        text = "".join(pick.choices(pieces, k=pick.randrange(1, 9)))
        assert pii.plain_spans(text) == spans_by_expression(text), text


def test_texts_are_searched_and_masked_in_spark(spark):
    text = "write to jo@example.org or 10.0.0.1"
    rows = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, text, "x"), (4, "w" * 50_000 + " 10.0.0.1", "x")], "doc_id long, text string, kind string")
    tagger = pii.fit(rows)
    found = {r.doc_id: r for r in rows.select("doc_id", pii.find("text", tagger).alias("spans"), pii.redact("text", tagger).alias("clean")).collect()}
    assert found[1].spans == found[2].spans == [] and found[1].clean == found[2].clean == ""
    assert [(s.kind, text[s.start : s.end]) for s in found[3].spans if s.plain] == [("email", "jo@example.org"), ("ip", "10.0.0.1")]
    assert found[3].clean == "write to <email> or <ip>" and found[4].clean == "w" * 50_000 + " <ip>"
    assert pii.fit(rows.limit(0)) is None and pii.fit(rows.filter("doc_id < 3")) is None


def test_windows_without_any_likely_tag_are_skipped_without_loss():
    import numpy as np

    tagger, draw = pii.Tagger(8, seed=1), np.random.default_rng(1)
    for bias in (0, 2, 4, 6):
        tagger.weights["bias"][0] = bias
        tagger.weights["next"] = draw.normal(0, 1, (5, 5))
        windows = draw.integers(0, pii.AT, (50, 40)).astype(np.uint8)
        scores = tagger._scores(windows.T)[0].transpose(0, 2, 1)
        assert (tagger.tag(windows)[0] == tagger._best(scores, tagger.weights["next"]).T).mean() > 0.999


def test_each_step_reads_two_characters_and_learns_from_both():
    import numpy as np

    tagger, draw = pii.Tagger(4, seed=3), np.random.default_rng(3)
    windows, tags = draw.integers(0, pii.AT, (6, 10)), draw.integers(0, 5, (6, 10))
    states, kept = tagger._read(windows.T, "there")
    assert len(states) == len(kept) == 5
    assert tagger._scores(windows.T)[0].shape == (10, 6, 5)
    slopes = tagger.slopes(windows, tags)[1]
    for name, weights in tagger.weights.items():
        way = draw.normal(size=weights.shape)
        weights += 1e-5 * way
        above = tagger.slopes(windows, tags)[0]
        weights -= 2e-5 * way
        below = tagger.slopes(windows, tags)[0]
        weights += 1e-5 * way
        assert abs((above - below) / 2e-5 - (slopes[name] * way).sum()) < 1e-6, name


def test_shapes_are_the_same_beside_other_scripts():
    for text in ("Meet AT 5\n", "at@at.at", "cat at_ (at)", ""):
        assert pii.shapes(text + "\u00e9")[: len(text)].tolist() == pii.shapes(text + "e")[: len(text)].tolist()
