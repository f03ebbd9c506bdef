"""Personal data in texts: addresses, card and phone numbers.

Plain forms are found by pattern and check digit, and always reported. A
character-level tagger adds forms that the patterns miss, such as a phone
number without its plus sign or an address with a written-out at sign. It is a
bidirectional LSTM whose outputs a linear-chain CRF ties together, trained on
spans that the patterns found and on disguised copies of them. It reads every
text from end to end in overlapping windows; each character keeps the tag from
the window in which it stands furthest from an edge.

Null and empty texts hold no personal data.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.texts import slices, whole_text

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int,plain:boolean>>"
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TRIGGER = re.compile(r"[0-9@]")

#: Ways to write an at sign that the patterns miss.
AT_SIGNS = (" at ", "(at)", "[at]", " (at) ", " [at] ", " @ ")
#: Disguised copies of each text to learn from.
COPIES = 4

Span = tuple[int, int, int]  # start, place in KINDS, end


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, in time linear in the text."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Spans that the patterns find, by start and kind."""
    if not TRIGGER.search(text):
        return []
    found = [(start, 0, end) for start, end in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for kind, pattern, least, most in ((2, CARD, 12, 19), (3, PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


# Characters by shape: a digit, a letter by case, white space, any other mark as it is.
# The word "at" has a shape of its own, for it can stand for the at sign.
MARKS = "0aA \n" + "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
PAD, OTHER, AT = range(len(MARKS), len(MARKS) + 3)
SECOND = AT + 1  # row of the first input weight for the second character of a step
AT_WORD = re.compile(r"[Aa][Tt]\b(?<=\b..)")
SHAPES = np.array([
    MARKS.index("0" if c.isdigit() else "a" if c.islower() else "A" if c.isupper() else c)
    if c.isalnum() or c in MARKS else OTHER for c in map(chr, range(128))
] + [MARKS.index("a")], np.uint8)
ASCII_SHAPES = SHAPES[:128].tobytes() * 2  # a table for bytes.translate
#: Characters at each end of a window that a neighbouring window sees better.
EDGE = 16
#: Characters of the windows that the tagger reads, and of the shorter ones that it learns from.
WINDOW, LESSON = 256, 64
#: Windows read at once.
TOGETHER = 512


def shapes(text: str) -> np.ndarray:
    if text.isascii():
        found = np.frombuffer(bytearray(text.encode().translate(ASCII_SHAPES)), np.uint8)
    else:
        found = SHAPES[np.minimum(np.frombuffer(text.encode("utf-32-le"), np.uint32), 128)]
    for m in AT_WORD.finditer(text):
        found[m.start() : m.end()] = AT
    return found


def _windows(length: int, size: int) -> np.ndarray:
    """Starts of the windows whose middles, and the first one's beginning, cover a text."""
    return np.arange(0, max(length - EDGE, min(length, 1)), size - 2 * EDGE)


def _cut(text: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    padded = np.concatenate([text, np.full(size, PAD, np.uint8)])
    return padded[starts[:, None] + np.arange(size)]


def _joined(windows: np.ndarray, length: int) -> np.ndarray:
    """One value for each character of a text, from the window in which it is most central."""
    return np.concatenate([windows[0, :EDGE], windows[:, EDGE:-EDGE].ravel()])[:length]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class Tagger:
    """Bidirectional LSTM with CRF transitions over character shapes; tag 0 is none, then KINDS.

    Each step of the LSTM reads two characters and scores the tags of both, which
    halves its steps. So windows have an even length. The second character's input
    weights stand below the first one's.
    """

    def __init__(self, hidden: int = 24, seed: int = 5):
        random = np.random.default_rng(seed)
        tags = len(KINDS) + 1
        self.hidden = hidden
        self.weights = {"out": random.normal(0, 0.1, (2 * hidden, 2 * tags)), "bias": np.zeros(tags), "next": np.zeros((tags, tags))}
        for way in ("there", "back"):
            self.weights[way + "_in"] = random.normal(0, 0.2, (2 * SECOND, 4 * hidden))
            self.weights[way + "_in"][:SECOND, hidden : 2 * hidden] += 1.0  # remember at first
            self.weights[way] = random.normal(0, hidden**-0.5, (hidden, 4 * hidden))

    def _read(self, chars: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States after each two characters (step, window, unit), and what the slopes need."""
        into, loop, size = self.weights[way + "_in"], self.weights[way], self.hidden
        h = c = np.zeros((chars.shape[1], size))
        states, kept = [], []
        for one, two in zip(chars[::2], chars[1::2]):
            z = into[one] + into[SECOND + two] + h @ loop
            gates = _sigmoid(z[:, : 3 * size])
            i, f, o = gates[:, :size], gates[:, size : 2 * size], gates[:, 2 * size :]
            g = np.tanh(z[:, 3 * size :])
            before, c = (h, c), f * c + i * g
            t = np.tanh(c)
            h = o * t
            states.append(h)
            kept.append((i, f, o, g, t, *before))
        return np.stack(states), kept

    def _read_slopes(self, chars: np.ndarray, way: str, kept: list, outer: np.ndarray) -> dict:
        into, loop = np.zeros_like(self.weights[way + "_in"]), np.zeros_like(self.weights[way])
        dh = dc = np.zeros_like(outer[0])
        for t in range(len(kept) - 1, -1, -1):
            i, f, o, g, tc, h, c = kept[t]
            dh = dh + outer[t]
            dc = dc + dh * o * (1 - tc * tc)
            dz = np.hstack([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * tc * o * (1 - o), dc * i * (1 - g * g)])
            np.add.at(into, chars[2 * t], dz)
            np.add.at(into, SECOND + chars[2 * t + 1], dz)
            loop += h.T @ dz
            dh, dc = dz @ self.weights[way].T, dc * f
        return {way + "_in": into, way: loop}

    def _scores(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        there, kept = self._read(chars, "there")
        back, kept_back = self._read(chars[::-1], "back")
        states = np.concatenate([there, back[::-1]], axis=2)
        scores = (states @ self.weights["out"]).reshape(len(states), chars.shape[1], 2, -1)
        return scores.swapaxes(1, 2).reshape(*chars.shape, -1) + self.weights["bias"], states, kept, kept_back

    def _sums(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-sums over all taggings up to and from each character, and over all."""
        follow = self.weights["next"]
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, len(scores)):
            ahead[t] = _log_sum(ahead[t - 1][:, :, None] + follow, 1) + scores[t]
            u = len(scores) - 1 - t
            behind[u] = _log_sum(follow + (scores[u + 1] + behind[u + 1])[:, None, :], 2)
        return ahead, behind, _log_sum(ahead[-1], 1)

    def slopes(self, windows: np.ndarray, tags: np.ndarray) -> tuple[float, dict]:
        """Mean negative log-likelihood of the tags, and its slope by each weight."""
        chars, tags = windows.T, tags.T
        scores, states, kept, kept_back = self._scores(chars)
        ahead, behind, total = self._sums(scores)
        follow, count = self.weights["next"], chars.shape[1]
        one = np.eye(len(follow))[tags]
        observed = np.einsum("tbi,tbj->ij", one[:-1], one[1:])
        loss = total.sum() - (scores * one).sum() - (observed * follow).sum()
        error = (np.exp(ahead + behind - total[:, None]) - one) / count
        pairs = ahead[:-1, :, :, None] + follow + (scores[1:] + behind[1:])[:, :, None, :] - total[:, None, None]
        by_step = error.reshape(len(states), 2, count, -1).swapaxes(1, 2).reshape(len(states), count, -1)
        outer = by_step @ self.weights["out"].T
        half = self.hidden
        return loss / count, {
            "out": np.einsum("tbh,tbk->hk", states, by_step), "bias": error.sum(axis=(0, 1)),
            "next": (np.exp(pairs).sum(axis=(0, 1)) - observed) / count,
            **self._read_slopes(chars, "there", kept, outer[:, :, :half]),
            **self._read_slopes(chars[::-1], "back", kept_back, outer[::-1, :, half:]),
        }

    def train(self, windows: np.ndarray, tags: np.ndarray, epochs: int = 16, rate: float = 0.02, seed: int = 5) -> None:
        random, step = np.random.default_rng(seed), 0
        first, second = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        for _ in range(epochs):
            for rows in np.array_split(random.permutation(len(windows)), max(1, len(windows) // 64)):
                step += 1
                for k, slope in self.slopes(windows[rows], tags[rows])[1].items():
                    first[k] += 0.1 * (slope - first[k])
                    second[k] += 0.001 * (slope * slope - second[k])
                    move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
                    self.weights[k] -= rate * move

    def _one_way(self, chars: np.ndarray, way: str) -> np.ndarray:
        """What one direction adds to the scores (step, tag of either character, window), in single precision."""
        size = self.hidden
        halves = np.repeat([0.5, 1.0], [3 * size, size])  # sigmoid(x) = (1 + tanh(x / 2)) / 2
        first, second = np.split(self.weights[way + "_in"] * halves, 2)

        def by_gate(x: np.ndarray) -> np.ndarray:  # gate, row, unit: each gate's values lie together
            return np.ascontiguousarray(x.reshape(-1, 4, size).swapaxes(0, 1), np.float32)

        into, loop = by_gate(first[:, None] + second), by_gate(self.weights[way] * halves)
        out = np.ascontiguousarray(np.split(self.weights["out"], 2)[way == "back"].T, np.float32)
        scores = np.empty((len(chars) // 2, len(out), chars.shape[1]), np.float32)
        z, entry = np.empty((2, 4, chars.shape[1], size), np.float32)
        gates, (i, f, o, g) = z[:3], z
        h, c = np.zeros((2, chars.shape[1], size), np.float32)
        for t, pair in enumerate(chars[::2].astype(np.intp) * len(first) + chars[1::2]):
            np.matmul(h, loop, out=z)
            z += into.take(pair, axis=1, out=entry, mode="clip")
            np.tanh(z, out=z)
            gates += 1
            gates *= 0.5
            c *= f
            i *= g
            c += i
            np.multiply(o, np.tanh(c, out=i), out=h)
            np.matmul(out, h.T, out=scores[t])
        return scores

    def tag(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best tags of each window, and each tag's own probability where a window has any but 0."""
        tags, chance = np.zeros(windows.shape, np.uint8), np.zeros(windows.shape, np.float32)
        follow = self.weights["next"].astype(np.float32)
        # Where no character gains by another tag than 0, even with the best transitions, all tags are 0.
        gain = follow - follow[0, 0]
        most = max(0, gain[:, 1:].max()) + max(0, gain[1:, 0].max())
        places, kept = [], []
        for first in range(0, len(windows), TOGETHER):
            chars = windows[first : first + TOGETHER].T
            scores = self._one_way(chars, "there")
            scores += self._one_way(chars[::-1], "back")[::-1]
            scores = scores.reshape(len(chars), -1, chars.shape[1])
            scores += self.weights["bias"].astype(np.float32)[:, None]
            lead = (scores[:, 1:].max(axis=1) - scores[:, 0]).max(axis=0)
            some = np.flatnonzero(lead + most >= 0)
            places.append(first + some)
            kept.append(scores[:, :, some])
            # Steps over many windows at once cost little more than over a few.
            if sum(map(len, places)) >= 2 * TOGETHER or first + TOGETHER >= len(windows):
                self._settle(np.concatenate(places), np.concatenate(kept, axis=2), follow, tags, chance)
                places, kept = [], []
        return tags, chance

    def _settle(self, places: np.ndarray, scores: np.ndarray, follow: np.ndarray, tags: np.ndarray, chance: np.ndarray) -> None:
        """Write the best tags of the windows at these places, and their probabilities."""
        if not len(places):
            return
        best = self._best(scores, follow)
        tags[places] = best.T
        if len(some := np.flatnonzero(best.any(axis=0))):
            ahead, behind, total = self._sums(scores[:, :, some].transpose(0, 2, 1).astype(np.float64))
            own = best[:, some, None].astype(np.int64)
            chance[places[some]] = np.exp(np.take_along_axis(ahead + behind - total[:, None], own, 2))[:, :, 0].T

    @staticmethod
    def _best(by_tag: np.ndarray, follow: np.ndarray) -> np.ndarray:
        """Most likely tags (time, window) under scores (time, tag, window)."""
        best, origin = by_tag[0], np.zeros(by_tag.shape, np.uint8)
        for t in range(1, len(by_tag)):
            top = best[0] + follow[0][:, None]
            for tag in range(1, len(follow)):
                route = best[tag] + follow[tag][:, None]
                origin[t][route > top] = tag
                np.maximum(top, route, out=top)
            best = top + by_tag[t]
        tags = np.empty((len(by_tag), by_tag.shape[2]), np.uint8)
        tags[-1] = best.argmax(axis=0)
        each = np.arange(tags.shape[1])
        for t in range(len(by_tag) - 1, 0, -1):
            tags[t - 1] = origin[t][tags[t], each]
        return tags


def all_spans(texts: list[str], tagger: Tagger | None, least: float = 0.95) -> list[list[tuple[Span, bool]]]:
    """Spans of each text, and whether a pattern found them.

    A span of the tagger counts if its characters are on average at least so
    likely, it holds as many digits as its kind needs, or an at sign or the word
    for it in an address, and no pattern's span overlaps it.
    """
    plain = [plain_spans(text) for text in texts]
    found = [[(span, True) for span in spans] for spans in plain]
    if tagger is None or not any(texts):
        return found
    starts = [_windows(len(text), WINDOW) for text in texts]
    windows = np.concatenate([_cut(shapes(text), s, WINDOW) for text, s in zip(texts, starts)])
    tags, chance = tagger.tag(windows)
    after = np.cumsum([len(s) for s in starts])
    tagged = np.append(0, np.cumsum(tags.any(axis=1)))
    for text, own, result, first, last in zip(texts, plain, found, after - [len(s) for s in starts], after):
        if tagged[first] == tagged[last]:
            continue
        kinds, sure = _joined(tags[first:last], len(text)), _joined(chance[first:last], len(text))
        bounds = np.flatnonzero(np.diff(kinds, prepend=0, append=0)).tolist()
        for start, end in zip(bounds, bounds[1:]):
            kind = int(kinds[start])
            digits = sum(c.isdigit() for c in text[start:end])
            at_sign = "@" in text[start:end] or AT_WORD.search(text, start, end)
            enough = (kind == 1 and end - start >= 6 and at_sign) or (kind == 2 and digits >= 4) or (kind == 3 and 12 <= digits <= 19) or (kind == 4 and 9 <= digits <= 15)
            if enough and sure[start:end].mean() >= least and not any(a < end and start < b for a, _, b in own):
                result.append(((start, kind - 1, end), False))
        result.sort()
    return found


def find(text: Column | str, tagger: Tagger | None) -> Column:
    """All spans of personal data of each text, by start and kind; ``plain`` marks those found by pattern."""

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())]))
        rows = [row for _, run in slices(texts) for row in all_spans(run, tagger)]
        return pa.array([[{"kind": KINDS[k], "start": a, "end": b, "plain": p} for (a, k, b), p in row] for row in rows], kind)

    return spans.asNondeterministic()(whole_text(text))


def redact(text: Column | str, tagger: Tagger | None) -> Column:
    """Texts with each piece of personal data replaced by its kind in angle brackets; null becomes empty."""

    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        clean = []
        for _, run in slices(texts):
            for text, spans in zip(run, all_spans(run, tagger)):
                parts, end = [], 0
                for (start, kind, stop), _ in spans:
                    if start >= end:
                        parts += [text[end:start], f"<{KINDS[kind]}>"]
                    end = max(end, stop)
                clean.append("".join([*parts, text[end:]]))
        return pa.array(clean, pa.string())

    return redacted(whole_text(text))


def _disguised(kind: int, value: str, random: np.random.Generator) -> str:
    """The same datum in a form that the patterns miss."""
    if kind == 0:
        if random.random() < 0.5:  # names without digits too
            value = re.sub("[0-9]+", lambda m: "".join(map(chr, random.integers(97, 123, len(m[0])))), value)
        return value.replace("@", str(random.choice(AT_SIGNS)))
    if kind == 2:
        digits = re.sub("[^0-9]", "", value)
        return str(random.choice([".", "/"])).join(digits[i : i + 4] for i in range(0, len(digits), 4))
    return value[1:] if kind == 3 else value


def training_windows(text: str, random: np.random.Generator, most: int = 16) -> list[tuple[np.ndarray, np.ndarray]]:
    """At most so many windows of a text with their tags, drawn from the text as written and disguised.

    Half of them are kept for windows without personal data, which would
    otherwise fill nearly all places.
    """
    chars, marks = [], []
    spans = plain_spans(text)
    for disguise in range(1 + COPIES if spans else 1):
        parts, tags, end = [], [], 0
        for start, kind, stop in spans:
            if start < end:
                continue
            value = _disguised(kind, text[start:stop], random) if disguise else text[start:stop]
            parts += [text[end:start], value]
            tags += [np.zeros(start - end, np.int64), np.full(len(value), kind + 1)]
            end = stop
        written = "".join([*parts, text[end:]])
        tags = np.concatenate([*tags, np.zeros(len(text) - end + LESSON, np.int64)])
        starts = _windows(len(written), LESSON)
        chars.append(_cut(shapes(written), starts, LESSON))
        marks.append(tags[starts[:, None] + np.arange(LESSON)])
    chars, marks = np.concatenate(chars), np.concatenate(marks)
    holds = marks.any(axis=1)
    others = random.permutation(np.flatnonzero(~holds))[: most // 2]
    chosen = [*others, *random.permutation(np.flatnonzero(holds))[: most - len(others)]]
    return [(chars[i], marks[i]) for i in chosen]


def fit(docs: DataFrame, texts: int = 2_000, windows: int = 3_000, per_text: int = 16, hidden: int = 16) -> Tagger | None:
    """Train a tagger on windows of at most ``texts`` texts that hold a digit or an at sign.

    The texts are those with the smallest hashes. Each gives at most ``per_text``
    windows, drawn at random from its plain and disguised forms alike, so that a
    long text full of numbers teaches both; ``windows`` bounds their total.
    Returns None if there are no such texts.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0).to_pylist():
                rows += training_windows(text, np.random.default_rng(len(text)), per_text)
            if rows:
                yield pa.RecordBatch.from_pydict({"chars": [r.tolist() for r, _ in rows], "tags": [t.tolist() for _, t in rows]})

    # Hashes first, so that only the chosen texts travel.
    marked = docs.select(whole_text().alias("text")).filter(F.col("text").rlike("[0-9@]")).withColumn("order", F.xxhash64("text"))
    last = marked.select("order").orderBy("order").limit(texts).agg(F.max("order")).first()[0]
    if last is None:
        return None
    chosen = marked.filter(F.col("order") <= last).dropDuplicates(["order"]).select("text")
    sample = chosen.mapInArrow(cut, "chars array<long>, tags array<long>").toPandas()
    chars, tags = np.array(sample.chars.tolist()), np.array(sample.tags.tolist())
    order = np.lexsort(np.hstack([chars, tags]).T)  # independent of the order of arrival
    order = np.random.default_rng(2).permutation(order)[:windows]
    tagger = Tagger(hidden)
    tagger.train(chars[order], tags[order])
    return tagger
