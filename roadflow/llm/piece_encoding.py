"""Byte-pair encoding of SentencePiece models, in time linear in the text.

A merge-type prefix table stores, for each prefix of a word, the one token that the
encoding of that prefix ends with: among the vocabulary pieces that end there (found by
an Aho-Corasick automaton), it is the one that may follow the last token of the rest.
Two tokens may follow each other if no merge across their border would have come before
the merges that built them. The ids are then read off backwards.

Text is cut before each space and between letters and other characters, where no piece
crosses, and words already met are looked up. Characters outside the vocabulary become byte pieces.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

SPACE = "▁"
CACHED_WORDS = 250_000
CACHED_LENGTH = 64  # longer words are encoded each time; both together bound a worker's memory
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
LETTER_RUNS = re.compile(f"[{LETTERS}]+|[^{LETTERS}]+")
MIXED = re.compile(f"[{LETTERS}][^{LETTERS}{SPACE}]|[^{LETTERS}{SPACE}][{LETTERS}]")


class PieceModel:
    """Vocabulary and merge order of a SentencePiece BPE model with byte fallback."""

    def __init__(self, model_file: str) -> None:
        vocabulary = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = vocabulary.get_piece_size()
        self.pieces = [vocabulary.id_to_piece(i) for i in range(size)]
        special = [vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i) for i in range(size)]
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if vocabulary.is_byte(i)}
        self.ids = {p: i for i, p in enumerate(self.pieces) if not special[i]}
        if any(SPACE in p.lstrip(SPACE) or p.startswith(SPACE * 2) and p.strip(SPACE) for p in self.ids):
            raise ValueError("pieces that cross a word's start are not supported")
        self.rank = {p: -vocabulary.get_score(i) for p, i in self.ids.items()}
        self.longest_run = max((len(p) for p in self.ids if not p.strip(SPACE)), default=1)
        self.left: dict[str, list] = {}
        self.right: dict[str, list] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if (piece.strip(SPACE) or piece == SPACE) and self._merge_history(piece):
                self.automaton.add_word(piece, (self.ids[piece], len(piece)))
        self.automaton.make_automaton()
        self.fits: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}
        self.inner: dict[str, bytes] = {}
        self.apart = not any(map(MIXED.search, self.ids))  # no piece joins letters and other characters
        self.runs: dict[int, list[int]] = {}
        texts = [b"" if special[i] else p.replace(SPACE, " ").encode() for i, p in enumerate(self.pieces)]
        for value, i in self.bytes.items():
            texts[i] = bytes([value])
        self.piece_texts = _table(texts)
        self.id_texts = _table([b"%d," % i for i in range(size)])

    def _merges(self, text: str) -> tuple[list[str], list[tuple[str, str]]]:
        """Merge adjacent symbols, best rank first and leftmost among equals; the symbols left and the merges made."""
        symbols, made = list(text), []
        while True:
            joined = [(self.rank.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(symbols, symbols[1:]))]
            rank, i = min(joined, default=(np.inf, 0))
            if rank == np.inf:
                return symbols, made
            made.append((symbols[i], symbols[i + 1]))
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]

    def _merge_history(self, piece: str) -> bool:
        """Record the symbols at both ends of a piece while it is built, with the rank at which each is merged away."""
        symbols, made = self._merges(piece)
        if len(symbols) > 1:
            return False  # no sequence of merges yields this piece
        parts = {a + b: (a, b) for a, b in made}
        for side, ends in ((0, self.left), (1, self.right)):
            chain, at = [(piece, np.inf)], piece
            while at in parts:
                chain.append((parts[at][side], self.rank[at]))
                at = parts[at][side]
            ends[piece] = chain
        return True

    def may_follow(self, a: str, b: str) -> bool:
        """Whether a and b stay two tokens when their texts meet."""
        rank = self.rank
        for x, x_until in self.right[a]:
            for y, y_until in self.left[b]:
                met = rank.get(x + y)
                if met is not None and met < x_until and met <= y_until and self._born(x) < y_until and self._born(y) < x_until:
                    return False
        return True

    def _born(self, symbol: str) -> float:
        return -np.inf if len(symbol) == 1 else self.rank[symbol]

    def encode_word(self, word: str) -> list[int]:
        """Ids of a text in which a space mark stands at the start at most."""
        last: list[int | None] = [None] * (len(word) + 1)  # stays None behind a character without a piece
        fits = self.fits
        for end, (token, length) in self.automaton.iter(word):
            if last[end + 1] is None:
                before = last[end + 1 - length]
                if before is not None:
                    pair = before << 32 | token
                    if pair not in fits:
                        fits[pair] = self.may_follow(self.pieces[before], self.pieces[token])
                    if not fits[pair]:
                        continue
                last[end + 1] = token
        ids: list[int] = []
        end = len(word)
        while end:
            token = last[end]
            if token is None:
                ids += [self.bytes[b] for b in reversed(word[end - 1].encode())]
                end -= 1
            else:
                ids.append(token)
                end -= len(self.pieces[token])
        return ids[::-1]

    def _space_run(self, length: int) -> list[int]:
        """Ids of a run of spaces that no word takes part of."""
        if length not in self.runs:
            full, rest = divmod(length, self.longest_run)
            self.runs[length] = [self.ids[SPACE * self.longest_run]] * full + [self.ids[s] for s in self._merges(SPACE * rest)[0]]
        return self.runs[length]

    def _word(self, part: str) -> bytes:
        """Ids of a word and the space before it. Runs of letters and of other characters are looked up apart."""
        runs = LETTER_RUNS.findall(part) if self.apart else [part]
        ids = []
        for i, run in enumerate(runs or [part]):
            cache, mark = (self.inner, "") if i else (self.words, SPACE)
            found = cache.get(run)
            if found is None:
                found = array("i", self.encode_word(mark + run)).tobytes()
                if len(run) <= CACHED_LENGTH:
                    cache[run] = found
            ids.append(found)
        return b"".join(ids)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, as int32."""
        if not text:
            return np.zeros(0, np.int32)
        parts = text.replace(SPACE, " ").split(" ")
        known = self.words
        found = list(map(known.get, parts))
        if None in found:
            for cache, most in ((known, CACHED_WORDS), (self.inner, CACHED_WORDS // 5), (self.fits, 5 * CACHED_WORDS)):
                if len(cache) >= most:
                    cache.clear()
            for i, part in enumerate(parts):
                if found[i] is None:
                    found[i] = self._word(part)
        if "" in parts:
            lone, spaces, joined = np.int32(self.ids[SPACE]).tobytes(), 0, []
            for part, ids in zip(parts, found):
                spaces += 1
                if part:
                    own = ids.startswith(lone)
                    joined += [np.array(self._space_run(spaces - (not own)), np.int32).tobytes(), ids[4 * own :]]
                    spaces = 0
            found = [*joined, np.array(self._space_run(spaces), np.int32).tobytes()]
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Text of ids; the space that encoding puts first is taken off, broken byte sequences become U+FFFD."""
        return _gather(self.piece_texts, ids).decode("utf-8", "replace").removeprefix(" ")


def _table(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = np.array([len(t) for t in texts], np.int64)
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum(lengths) - lengths, lengths


def _gather(table: tuple[np.ndarray, np.ndarray, np.ndarray], ids: np.ndarray) -> bytes:
    """The table's texts for ids, joined."""
    data, starts, lengths = table
    size = lengths[ids]
    shift = starts[ids] - (np.cumsum(size) - size)
    return data[np.repeat(shift, size) + np.arange(size.sum())].tobytes()


@lru_cache(maxsize=1)
def piece_model(model_file: str) -> PieceModel:
    """The model, loaded once per worker."""
    return PieceModel(model_file)


def encode_texts(documents: DataFrame, model_file: str) -> DataFrame:
    """doc_id and ids (array of int) of every text.

    Null and empty texts have no ids. Repeated rows are encoded alike, other columns are ignored.
    """

    def encode(batches):
        model = piece_model(model_file)
        for batch in batches:
            ids = [model.encode(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """doc_id and text of every row of ids; null ids give an empty text."""

    def decode(batches):
        model = piece_model(model_file)
        for batch in batches:
            texts = [model.decode(np.array(i.as_py() or [], np.int32)) for i in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def encoding_digests(documents: DataFrame, model_file: str) -> DataFrame:
    """Round trip of every text in one pass: doc_id, n_tokens, SHA-256 of the ids joined by commas and of the decoded text."""
    from hashlib import sha256

    def digest(batches):
        model = piece_model(model_file)
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for text in batch.column(1):
                ids = model.encode(text.as_py() or "")
                counts.append(len(ids))
                encoded.append(sha256(_gather(model.id_texts, ids)[:-1]).hexdigest())
                decoded.append(sha256(model.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(encoded), pa.array(decoded)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    columns = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return documents.select("doc_id", "text").mapInArrow(digest, columns)
