"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists the pieces of the vocabulary that end at each
character, and dynamic programming carries the best total score and, with it,
only the number of pieces. Ties go to the piece that starts first, as in the
tokenizer library. A character that no piece covers counts as one unknown
token, neighbouring ones together.

White space ends a word and no piece spans the start of a word, so each word
is counted once and remembered. Null and empty texts have no tokens.
"""

from __future__ import annotations


import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.llm.texts import WordCache, slices, whole_text, worker_state

#: Stands for a space in a vocabulary's pieces.
SPACE = "▁"
#: How far an unknown character scores below the worst piece.
UNKNOWN_PENALTY = 10.0


class UnigramCounter:
    """Counts the pieces of the best segmentation under (piece, score) pairs."""

    def __init__(self, vocabulary: tuple[tuple[str, float], ...]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min((score for _, score in vocabulary), default=0.0) - UNKNOWN_PENALTY
        self.words = WordCache(self.count_word)

    def count_word(self, word: str) -> int:
        """Pieces of the best segmentation of a word."""
        size = len(word)
        pieces: list[list[tuple[int, float]]] = [[] for _ in range(size)]
        if len(self.automaton):
            for last, piece in self.automaton.iter(word):
                pieces[last].append(piece)
        # By end position: the best score, its number of pieces, and whether it ends in an unknown.
        best = [(0.0, 0, False)]
        for last, found in enumerate(pieces):
            top = None
            # The automaton lists the longest piece first, so equal scores keep the earliest start.
            for length, score in found:
                before = best[last + 1 - length]
                total = before[0] + score
                if top is None or total > top[0]:
                    top = total, before[1] + 1, False
            if not found or found[-1][0] > 1:
                before = best[last]
                total = before[0] + self.unknown
                if top is None or total > top[0]:
                    top = total, before[1] + (not before[2]), True
            best.append(top)
        return best[size][1]

    def count(self, text: str) -> int:
        """Pieces of a text whose words are each preceded by a space."""
        if not text:
            return 0
        marked = text.replace(" ", SPACE)
        if SPACE + SPACE in marked or marked[0] == SPACE or marked[-1] == SPACE:
            return self.count_word(SPACE + marked)
        return sum(map(self.words.__getitem__, map(SPACE.__add__, marked.split(SPACE))))


def count_tokens(text: Column | str, vocabulary: tuple[tuple[str, float], ...]) -> Column:
    """Number of unigram tokens of each text."""

    @F.arrow_udf("long")
    def counts(texts: pa.Array) -> pa.Array:
        counter = worker_state(UnigramCounter, vocabulary)
        return pa.array([counter.count(text) for _, run in slices(texts) for text in run], pa.int64())

    return counts(whole_text(text))


def piece_scores(model: bytes) -> tuple[tuple[str, float], ...]:
    """The ordinary pieces of a sentencepiece model and their scores, without control and byte pieces."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    ordinary = (
        i for i in range(pieces.get_piece_size())
        if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i) or pieces.is_unused(i))
    )
    return tuple((pieces.id_to_piece(i), pieces.get_score(i)) for i in ordinary)
