"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The model's normaliser comes first: a transducer that reads the longest rule at
each place and writes what it stands for, then tidies blanks as the model asks.
Each piece is an arc that reads its characters and writes its id; a
character that no piece has is an arc to the ids of its bytes. Composed with a
text, the arcs form a graph over its positions, and the encoding is the path of
least total weight.

For a model of merges (BPE), arcs are composed with a second automaton that lets
one piece follow another only if merging their characters gives just these two.
An automaton that knows after each character which pieces end there finds the arcs,
so that no time goes into strings that are no pieces.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tablescope.llm.remembered import Remembered
from tablescope.llm.workspace import ship

ship(__name__)

BLANK = "▁"
_CHUNK = re.compile(" *[^ ]+| +")
_SPACES = re.compile("  +")


class Normaliser:
    """Rewrites a text by the rules of a SentencePiece model; a blank is written as a space.

    ``rules`` maps strings to what is written for them, ``tidy`` drops repeated and outer spaces.
    """

    def __init__(self, rules: dict[str, str], tidy: bool):
        self.rules, self.tidy = rules, tidy
        self.longest: dict[str, int] = {}
        for read in rules:
            self.longest[read[0]] = max(len(read), self.longest.get(read[0], 0))

    @classmethod
    def of(cls, model: bytes) -> Normaliser:
        from sentencepiece import SentencePieceNormalizer

        given = SentencePieceNormalizer(model_proto=model)
        try:
            rules = dict(given.decompile())
        except RuntimeError as error:
            if "No precompiled charsmap" not in str(error):
                raise
            rules = {}
        return cls(rules, tidy=BLANK * 2 not in given.normalize("a  a"))

    def rewrite(self, text: str) -> str:
        out, done, k = [], 0, 0
        while k < len(text):
            for size in range(self.longest.get(text[k], 0), 0, -1):
                written = self.rules.get(text[k : k + size])
                if written is not None:
                    out += [text[done:k], written]
                    k = done = k + size
                    break
            else:
                k += 1
        return "".join([*out, text[done:]])

    def __call__(self, text: str) -> str:
        if self.rules:
            text = self.rewrite(text)
        if self.tidy:  # a blank sign in the text itself counts as a space only at the end
            return _SPACES.sub(" ", text).lstrip(" ").replace(BLANK, " ").rstrip(" ")
        return text.replace(BLANK, " ")


class PieceTransducer:
    """Encodes and decodes with the model in ``model`` (the content of a SentencePiece file).

    ``merges`` tells a model of merges from one of independent pieces (unigram). Models that write blanks in another way
    than as a sign before the word are refused.
    """

    def __init__(self, model: bytes, merges: bool = True):
        from sentencepiece import SentencePieceProcessor

        given = SentencePieceProcessor(model_proto=model)
        written = given.normalize("a a")
        if written not in (f"a{BLANK}a", f"{BLANK}a{BLANK}a"):
            raise ValueError(f"the model writes 'a a' as {written!r}, which is not supported")
        self.normalise, self.leading = Normaliser.of(model), written[0] == BLANK
        ids = range(given.get_piece_size())
        self.bytes = {int(given.id_to_piece(i)[3:-1], 16): i for i in ids if given.is_byte(i)}
        usable = [i for i in ids if not (given.is_byte(i) or given.is_control(i) or given.is_unknown(i) or given.is_unused(i))]
        self.pieces = {given.id_to_piece(i).replace(BLANK, " "): i for i in usable}
        self.weight = {piece: -given.get_score(i) for piece, i in self.pieces.items()}
        # The longest piece with given last three characters; all others have two at most.
        self.longest: dict[str, int] = {}
        for piece in self.pieces:
            self.longest[piece[-3:]] = max(len(piece), self.longest.get(piece[-3:], 2))
        self.joined = {piece[k : k + 2] for piece in self.pieces for k in range(len(piece) - 1)}
        self.unknown, self.merges = given.unk_id(), merges
        self.written = defaultdict(bytes, {i: p.encode() for p, i in self.pieces.items()} | {i: bytes([b]) for b, i in self.bytes.items()})
        self.begins = {piece[:k] for piece in self.pieces for k in range(1, len(piece) + 1)}
        self.follows, self.reached, self.codes = Remembered(self.may_follow), Remembered(self.reach), Remembered(self.code)
        self.words, self.parts = Remembered(self.word), Remembered(self.ids)

    def merged(self, text: str) -> list[str]:
        """The characters of a short text, joined pair by pair, the pair of least weight first."""
        parts = list(text)
        while len(parts) > 1:
            pairs = [(self.weight[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.weight]
            if not pairs:
                break
            k = min(pairs)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def may_follow(self, pair: tuple[str, str]) -> bool:
        """Whether merging the characters of two pieces gives just these two."""
        return self.merged(pair[0] + pair[1]) == [*pair]

    def reach(self, read: str) -> tuple[str, list[str]]:
        """The longest end of ``read`` that a piece begins with, and all pieces that ``read`` ends with, the longest first."""
        while read and read not in self.begins:
            read = read[1:]
        return read, [read[k:] for k in range(len(read)) if read[k:] in self.pieces]

    def merged_path(self, text: str) -> list[str]:
        """The only path on which every piece may follow the one before it."""
        reached, follows = self.reached, self.follows
        last, read = [""], ""
        for end, character in enumerate(text, 1):
            read, pieces = reached[read + character]
            for piece in pieces:
                start = end - len(piece)
                if not start or follows[last[start], piece]:
                    break
            else:
                piece = character
            last.append(piece)
        return self.back(last)

    @staticmethod
    def back(last: list[str]) -> list[str]:
        """The pieces of a path, from the last piece at every position it may reach."""
        found, end = [], len(last) - 1
        while end:
            found.append(last[end])
            end -= len(last[end])
        return found[::-1]

    def path(self, text: str) -> list[str]:
        """The pieces on the path of least weight from the start of ``text`` to its end."""
        if self.merges:
            return self.merged_path(text)
        weight, worst = self.weight, 1e9
        best: list[tuple[float, str]] = [(0.0, "")]
        for end in range(1, len(text) + 1):
            reached = (float("inf"), "")
            for start in range(max(0, end - self.longest.get(text[max(0, end - 3) : end], 2)), end):
                piece = text[start:end]
                cost = weight.get(piece)
                if cost is None:
                    if start < end - 1:
                        continue
                    cost = worst
                cost += best[start][0]
                if cost < reached[0]:
                    reached = (cost, piece)
            best.append(reached)
        return self.back([piece for _, piece in best])

    def ids(self, text: str) -> bytes:
        return b"".join([self.codes[piece] for piece in self.path(text)])

    def code(self, piece: str) -> bytes:
        """The id of a piece, or of the bytes of a character that is none, as little-endian 32-bit integers."""
        number = self.pieces.get(piece)
        return np.array([number] if number is not None else [self.bytes.get(b, self.unknown) for b in piece.encode()], "<i4").tobytes()

    def word(self, text: str) -> bytes:
        """The ids of a word, cut where no piece has the two characters side by side, so that no path crosses there."""
        cuts = [k for k in range(1, len(text)) if text[k - 1 : k + 1] not in self.joined]
        return b"".join([self.parts[text[a:b]] for a, b in zip([0, *cuts], [*cuts, len(text)])])

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit integers. No piece reaches over the start of a word."""
        if not text:
            return b""
        text = self.normalise(text)
        if not text and self.normalise.tidy:
            return b""
        if not self.leading:
            chunks = _CHUNK.findall(text)
        elif not text or "  " in text or text[0] == " " or text[-1] == " ":
            chunks = _CHUNK.findall(" " + text)
        else:
            chunks = [" " + w for w in text.split(" ")]
        return b"".join(map(self.words.__getitem__, chunks))

    def decode(self, ids: bytes) -> str:
        """The normalised text that ids stand for, without the blank put before it."""
        written = self.written
        data = b"".join([written[i] for i in np.frombuffer(ids, "<i4").tolist()])
        return data[(self.leading or self.normalise.tidy) and data[:1] == b" " :].decode(errors="replace")


def encode_documents(docs: DataFrame, model: bytes, merges: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every whole text as piece ids: ``id_col``, ``ids`` (array) and ``restored``, true if decoding gives the text again.

    A null text counts as empty and has no ids. What the model's normaliser changes is not restored; its blank sign decodes
    to a space.
    """

    shared = docs.sparkSession.sparkContext.broadcast({"model": model})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A broadcast value lives as long as the worker process, so the next task goes on with what this one learns.
        if "transducer" not in shared.value:
            shared.value["transducer"] = PieceTransducer(shared.value["model"], merges)
        transducer = shared.value["transducer"]
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                texts = part.column(1).to_pylist()
                ids = [transducer.encode(t) for t in texts]
                restored = pa.array([transducer.decode(i) == t for i, t in zip(ids, texts)], pa.bool_())
                ends = pa.array(np.r_[0, np.cumsum([len(i) // 4 for i in ids])].astype(np.int32))
                lists = pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays([part.column(0), lists, restored], names=["id", "ids", "restored"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")))
    return texts.mapInArrow(run, "id long, ids array<int>, restored boolean").withColumnRenamed("id", id_col)
