"""Exact tokenizer output at the cost of a dictionary lookup per word.

Both supported tokenizer families cut a text at white space before they merge anything,
so the ids of a text are the ids of its white-space pieces in a row. Each distinct piece is
encoded once by the ``tokenizers`` library and remembered by the Python worker; texts with
white space or special strings for which that does not hold are encoded whole.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from struct import pack

import pyarrow as pa
import pyarrow.compute as pc

from quarry.llm.texts import worker_state

#: White space other than single blanks and line feeds, and the start of special strings.
_ODD_BLANKS = r"[ \n][ \n]|^[ \n]|[\t\r\x0b\x0c\x1c-\x1f]|\x{85}|\x{a0}|\x{1680}|[\x{2000}-\x{200a}]|\x{2028}|\x{2029}|\x{202f}|\x{205f}|\x{3000}|<\|"
_ODD_WORDS = r"[\x1c-\x1f]|<\|"
#: Marks that end a word and form one pre-token with each other, never with letters.
_MARKS = ".,;:!?#$%&*|"


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


def read_tokenizer(path: str) -> str:
    """The tokenizer's definition as text, to be broadcast: executors need no copy of the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


class PieceEncoder:
    """Encodes texts with a ``tokenizers`` definition, one white-space piece at a time."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.merges = self.tokenizer.model
        self.keeps_blanks = json.loads(definition).get("normalizer") is None
        self.letters = _byte_letters()
        self.lead = self.letters[32] if self.keeps_blanks else ""
        self.line_feed = self.whole("\n")
        self.tails: dict[str, list[int]] = {}

    def whole(self, text: str) -> list[int]:
        """Ids of a text by the library's whole path."""
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def split(self, text: str) -> list[str]:
        """Pieces with the blank before them left out; a piece after a line feed keeps it."""
        return f"\n{text}".replace("\n", " \n").split(" ")[1:] if self.keeps_blanks else text.split()

    def odd(self, texts: pa.Array) -> list[bool]:
        """Texts that must be encoded whole."""
        return pc.match_substring_regex(texts, _ODD_BLANKS if self.keeps_blanks else _ODD_WORDS).to_pylist()

    def piece(self, piece: str) -> list[int]:
        """Ids of one piece.

        A Latin word with marks behind it is two pre-tokens and goes straight to the merge
        model; everything else takes the library's whole path.
        """
        lead, ids, rest = self.lead, [], piece
        if lead and piece[:1] == "\n":
            lead, ids, rest = "", self.line_feed, piece[1:]
        word = rest.rstrip(_MARKS)
        if word.isascii() and word.isalpha():
            ids = ids + [t.id for t in self.merges.tokenize(lead + (word if self.lead else word.lower()))]
        elif word.isalpha() and max(word) < "\u0130":
            text = (word if self.lead else word.lower()).encode().decode("latin-1").translate(self.letters)
            ids = ids + [t.id for t in self.merges.tokenize(lead + text)]
        else:
            return self.whole(f" {piece}" if lead else piece)
        tail = rest[len(word):]
        if tail:
            if tail not in self.tails:
                if len(self.tails) > 10_000:
                    self.tails.clear()
                self.tails[tail] = self.whole(tail)
            ids += self.tails[tail]
        return ids


class PieceCache(dict):
    """What is known of each piece; a missing one is worked out when it is looked up.

    ``limit`` bounds the entries; when they pass it, ``trim`` starts afresh from ``seed``.
    Results never depend on it.
    """

    def __init__(self, work_out: Callable[[str], object], seed: dict | None = None, limit: int = 1_000_000):
        super().__init__(seed or {})
        self.work_out, self.seed, self.limit = work_out, seed or {}, limit

    def __missing__(self, piece: str):
        value = self[piece] = self.work_out(piece)
        return value

    def trim(self) -> None:
        if len(self) > self.limit:
            self.clear()
            self.update(self.seed)


class TextEncoder:
    """Encodes Arrow text columns through a cache of pieces."""

    def __init__(self, definition: str):
        self.encoder = PieceEncoder(definition)
        self.known = PieceCache(lambda p: _packed(self.encoder.piece(p)))

    @classmethod
    def of_worker(cls, definition: str, key: str) -> TextEncoder:
        """The encoder that this Python worker keeps under ``key``."""
        state = worker_state()
        if ("encoder", key) not in state:
            state["encoder", key] = cls(definition)
        return state["encoder", key]

    def ids(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        self.known.trim()
        texts = pc.fill_null(texts, "")
        encoder, find = self.encoder, self.known.__getitem__
        skip = 4 if encoder.keeps_blanks else 0  # the line feed put before the text
        return [_packed(encoder.whole(text)) if odd else b"".join(map(find, encoder.split(text)))[skip:]
                for odd, text in zip(encoder.odd(texts), texts.to_pylist())]


def _packed(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)
