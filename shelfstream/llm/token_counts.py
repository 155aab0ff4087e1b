"""Exact token counts of every prefix of a text.

In byte-pair encoding the last token of a prefix is settled by the prefixes
before it: it is the one ending that the tokenizer would leave apart from the
last token of what comes before.  So the counts of all prefixes of a piece of
text follow from each other, without encoding any prefix.  They are stored as
steps, one signed byte per character: the count of a prefix is the sum of its
steps.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shelfstream.llm.storage import by_batch
from shelfstream.llm.words import row_slices

# White space as the tokenizers library knows it; Python also counts U+001C to U+001F.
BLANKS = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
# The split pattern of byte-level BPE vocabularies.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+".replace(
    r"[^\s", f"[^{BLANKS}").replace(r"\S", f"[^{BLANKS}]").replace(r"\s", f"[{BLANKS}]"))
CHUNKS = re.compile(f"[{BLANKS}]*[^{BLANKS}]+|[{BLANKS}]+")
# Byte-level vocabularies write each byte as one character: printable ones as themselves, others from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
LETTERS = [chr(b if b in _PRINTABLE else 256 + sum(a not in _PRINTABLE for a in range(b))) for b in range(256)]
SLICE_BYTES = 4 << 20
REMEMBERED = 1_000_000  # chunks whose steps a worker keeps


def count_tokens(docs: DataFrame, tokenizer_file: str, budget: int = 1024, steps: bool = False) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit`` and ``budget_chars`` of every row.

    Counts are those of the byte-level BPE tokenizer in ``tokenizer_file``
    without added tokens; its special strings in a text count as one token.
    ``over_limit`` says whether the text has more than ``budget`` tokens,
    ``budget_chars`` how many characters its longest prefix within the budget
    has.  With ``steps`` the prefix table itself is returned too, for
    ``prefix_counts``.  Null reads as the empty text, which has no tokens.
    Other columns are ignored.
    """
    names = ["doc_id", "n_bytes", "n_tokens", "over_limit", "budget_chars"] + ["steps"] * steps

    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        table, rows = _table(tokenizer_file), []
        for start, stop in row_slices(batch.column("text"), SLICE_BYTES):
            texts = [t or "" for t in batch.column("text").slice(start, stop - start).to_pylist()]
            table.learn(texts)
            for text in texts:
                own = table.steps(text)
                total, fits = int(np.frombuffer(own, np.int8).sum(dtype=np.int64)), len(text)
                if total > budget:
                    fits = int(np.flatnonzero(prefix_counts(own) <= budget)[-1])
                rows.append((len(text.encode()), total, total > budget, fits, own if steps else None))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.binary()))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns[:len(names) - 1]], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        by_batch(count), f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean, budget_chars long"
        + ", steps binary" * steps)


def prefix_counts(steps: bytes) -> np.ndarray:
    """Token counts of the prefixes of 0, 1, 2, ... characters."""
    counts = np.zeros(len(steps) + 1, np.int64)
    np.cumsum(np.frombuffer(steps, np.int8), out=counts[1:])
    return counts


@lru_cache(maxsize=1)
def _table(tokenizer_file: str) -> PrefixTable:
    return PrefixTable(tokenizer_file)


class PrefixTable:
    """Finds and remembers the steps of the chunks that texts are made of."""

    def __init__(self, tokenizer_file: str):
        tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = tokenizer.model
        self.endings = ahocorasick.Automaton()
        for token in tokenizer.get_vocab(with_added_tokens=False):
            self.endings.add_word(token, token)
        self.endings.make_automaton()
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.apart: dict[tuple[str, str], bool] = {}
        self.chunks: dict[str, bytes] = {}
        self.short: dict[str, list[int]] = {}
        self.coded, self.last, self.count = "", [""], [0]
        self.latest = "", b""

    def learn(self, texts: list[str]) -> None:
        """Work out the new chunks of many texts in alphabetical order, so that each starts from its neighbour."""
        if len(self.chunks) > REMEMBERED:
            self.chunks.clear()
        new = set()
        for text in texts:
            new.update(CHUNKS.findall(text))
        for chunk in sorted(new.difference(self.chunks)):
            self.chunks[chunk] = self._chunk(chunk)

    def steps(self, text: str) -> bytes:
        """One signed byte per character: how much it changes the token count of the text up to it."""
        if self.special is None or not (found := self.special.search(text)):
            return self._plain(text)
        out = []
        while found:
            before = text[:found.end() - 1]  # until its last character, a special string is ordinary text
            own = self._plain(before)
            whole = int(prefix_counts(self._plain(text[:found.start()]))[-1]) + 1
            out += own, np.int8(whole - int(prefix_counts(own)[-1])).tobytes()
            text = text[found.end():]
            found = self.special.search(text)
        return b"".join([*out, self._plain(text)])

    def _plain(self, text: str) -> bytes:
        chunks = CHUNKS.findall(text)
        known = self.chunks
        try:
            return b"".join(map(known.__getitem__, chunks))
        except KeyError:
            for chunk in chunks:
                if chunk not in known:
                    known[chunk] = self._chunk(chunk)
            return b"".join(map(known.__getitem__, chunks))

    def _chunk(self, chunk: str) -> bytes:
        """Steps of white space followed by one run of other characters."""
        counts, total, at = [0], 0, 0
        gap = len(chunk) - len(chunk.lstrip(BLANKS))
        if gap < 2 and gap < len(chunk) and "'" not in chunk:  # the pieces' prefixes are those of the chunk
            word = chunk[gap:]
            pieces = [chunk] if chunk[0] in " " + word and word.isascii() and word.isalpha() else PIECES.findall(chunk)
            return b"".join(map(self._piece_steps, pieces))
        if gap > 1:  # as long as nothing follows, white space is one piece
            blank = self._piece(chunk[:gap])
            if gap == len(chunk):
                return self._steps([0, *blank])
            counts += blank
            total, at = blank[gap - 2], gap - 1
        for piece in PIECES.findall(chunk, at):
            own = self._piece(piece) if len(piece) > 3 else self._short(piece)
            if piece[0] == "'" and len(piece) > 1 and piece[1].isalpha():  # a mark, then letters, until it is complete
                own = [1, *(1 + n for n in self._piece(piece[1:-1])), own[-1]]
            counts += [total + n for n in own[len(counts) - 1 - at:]]
            total += own[-1]
            at += len(piece)
        return self._steps(counts)

    @staticmethod
    def _steps(counts: list[int]) -> bytes:
        return bytes([(b - a) & 0xFF for a, b in zip(counts, counts[1:])])

    def _piece_steps(self, piece: str) -> bytes:
        if piece == self.latest[0]:
            return self.latest[1]
        if len(piece) > 3:
            self.latest = piece, self._steps([0, *self._piece(piece)])
            return self.latest[1]
        return self._steps([0, *self._short(piece)])

    def _short(self, piece: str) -> list[int]:
        """As ``_piece``, remembered; marks between words so leave the state of the last word alone."""
        if piece not in self.short:
            state, self.coded, self.last, self.count = (self.coded, self.last, self.count), "", [""], [0]
            self.short[piece] = self._piece(piece)
            self.coded, self.last, self.count = state
            if len(self.short) > REMEMBERED:
                self.short = {piece: self.short[piece]}
        return self.short[piece]

    def _piece(self, piece: str) -> list[int]:
        """Token counts of the prefixes of one piece, by character."""
        simple = piece.isascii() and piece.isprintable()
        coded = piece.replace(" ", LETTERS[32]) if simple else "".join(map(LETTERS.__getitem__, piece.encode()))
        apart, same = self.apart, 0
        for a, b in zip(coded, self.coded):
            if a != b:
                break
            same += 1
        last, count = self.last, self.count
        del last[same + 1:], count[same + 1:]
        self.coded = coded
        for at, token in self.endings.iter(coded):  # by where they end, longest first
            if at < same:
                continue
            begin = at + 1 - len(token)
            pair = last[begin], token
            fits = apart.get(pair)
            if fits is None:
                if len(apart) > REMEMBERED:
                    apart.clear()
                fits = apart[pair] = self._apart(*pair)
            if fits:
                last.append(token)
                count.append(count[begin] + 1)
                same = at + 1
        if len(coded) == len(piece):
            return count[1:]
        ends = np.cumsum([len(c.encode()) for c in piece])
        return [count[e] for e in ends]

    def _apart(self, left: str, right: str) -> bool:
        """Whether the tokenizer leaves two neighbouring tokens as they are."""
        return [t.value for t in self.model.tokenize(left + right)] == [t for t in (left, right) if t]
