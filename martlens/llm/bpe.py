"""Byte-level BPE encoding and decoding of text columns.

A word starts as one part per byte, held in a contiguous array beside the merge
ranks of adjacent parts. The array is scanned for the lowest rank, the boundary
inside that pair is deleted, and only the ranks beside the new part are looked
up again, until no pair can merge. Tasks run this over the arrays of all words
that they have not met yet at once, and keep the ids of frequent words.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.llm import tables

#: The split into words that byte-level BPE vocabularies of this family are made with.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_NONE = np.iinfo(np.int32).max
_GROUP_CHARS = 1 << 20
_KNOWN_WORDS = 400_000


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Merges and tokens of a byte-level BPE file in the JSON format of the ``tokenizers`` library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        if content["model"]["type"] != "BPE" or (content["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError(f"{path} holds no byte-level BPE vocabulary")
        ids, alphabet = content["model"]["vocab"], byte_alphabet()
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.tokens = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, number in ids.items():
            self.tokens[number] = bytes(alphabet[c] for c in token)
        for token, number in self.special.items():
            self.tokens[number] = token.encode()
        self.byte_ids = np.zeros(256, np.int32)
        for character, byte in alphabet.items():
            self.byte_ids[byte] = ids[character]
        merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        by = np.argsort(pairs)
        self.pairs, self.ranks = pairs[by], by.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of adjacent parts; the highest number if they never merge."""
        pairs = left.astype(np.int64) << 32 | right
        place = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[place] == pairs, self.ranks[place], _NONE)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Token ids of words as packed 32-bit numbers.

        Pairs of the lowest rank inside one word don't wait for each other: a merge
        only makes pairs that the vocabulary ranks later.
        """
        sizes = np.array([len(w) for w in words], np.int64)
        word = np.repeat(np.arange(len(words)), sizes)
        part = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        ranks = np.full(len(part), _NONE, np.int32)
        inner = np.flatnonzero(word[1:] == word[:-1])
        ranks[inner] = self.rank(part[inner], part[inner + 1])
        ready: list[tuple[np.ndarray, np.ndarray]] = []
        while len(part):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            length = np.diff(np.append(first, len(word)))
            lowest = np.repeat(np.minimum.reduceat(ranks, first), length)
            over = lowest == _NONE
            if over.any():
                ready.append((word[over], part[over]))
                word, part, ranks, lowest = word[~over], part[~over], ranks[~over], lowest[~over]
            at = np.flatnonzero(ranks == lowest)
            if len(at) > 1:  # in a run of equal parts every second pair merges
                begins = np.append(True, (at[1:] != at[:-1] + 1) | (word[at[1:]] != word[at[:-1]]))
                at = at[(at - at[np.maximum.accumulate(np.where(begins, np.arange(len(at)), 0))]) % 2 == 0]
            part[at] = self.merged[ranks[at]]
            stays = np.ones(len(part), bool)
            stays[at + 1] = False
            place = np.cumsum(stays)[at] - 1
            last = np.append(word[1:] != word[:-1], True)[at + 1] if len(at) else at
            word, part, ranks = word[stays], part[stays], ranks[stays]
            ranks[place[last]] = _NONE
            fresh = place[~last]
            ranks[fresh] = self.rank(part[fresh], part[fresh + 1])
            before = place[place > 0] - 1
            before = before[word[before] == word[before + 1]]
            ranks[before] = self.rank(part[before], part[before + 1])
        owner, part = (np.concatenate(x) for x in zip(*ready, strict=True)) if ready else (word, part)
        by = np.argsort(owner, kind="stable")
        body = part[by].astype("<i4").tobytes()
        ends = (np.cumsum(np.bincount(owner, minlength=len(words))) * 4).tolist()
        return [body[a:b] for a, b in zip([0, *ends], ends, strict=False)]


class Encoder:
    """Encodes texts; remembers a bounded number of words."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.known = vocabulary, {}
        self.pattern = regex.compile(WORD_PATTERN)
        self.special = regex.compile("(" + "|".join(regex.escape(s) for s in sorted(vocabulary.special, key=len, reverse=True)) + ")")

    def words(self, text: str) -> Iterator[list[str]]:
        """The words of a text, in lists of bounded size."""
        if len(text) <= _GROUP_CHARS:
            yield self.pattern.findall(text)
            return
        found = (match[0] for match in self.pattern.finditer(text))
        while some := list(islice(found, _GROUP_CHARS // 4)):
            yield some

    def ids(self, lists: list[list[str]]) -> list[bytes]:
        if len(self.known) > _KNOWN_WORDS:
            self.known.clear()
        fresh = list(set().union(*lists).difference(self.known))
        if fresh:
            self.known.update(zip(fresh, self.vocabulary.merge([w.encode() for w in fresh]), strict=True))
        return [b"".join(map(self.known.__getitem__, words)) for words in lists]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of texts that are short together, or of one long text."""
        special = self.vocabulary.special
        if len(texts) > 1 and not any(s in t for s in special for t in texts):
            return self.ids([self.pattern.findall(t) for t in texts])
        out = []
        for text in texts:
            pieces = self.special.split(text) if special else [text]
            out.append(b"".join(np.int32(special[piece]).tobytes() if odd % 2 else b"".join(self.ids([w])[0] for w in self.words(piece))
                                for odd, piece in enumerate(pieces)))
        return out


def default_vocabulary(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(docs: DataFrame, vocabulary_path: str, text_col: str = "text") -> DataFrame:
    """Every row with its token ids.

    Returns ``rest`` (a struct of all columns but the text) and ``ids``. Texts of
    any length are encoded whole; null and empty ones have no tokens. Special
    tokens that are spelled out in a text get their own id.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(vocabulary_path))

    def run(batches):
        encoder = Encoder(vocabulary.value)
        for batch in batches:
            rest, column, row = batch.column(0), batch.column(1), 0
            while row < len(batch):
                texts, size = [], 0
                while row + len(texts) < len(batch) and (not texts or size < _GROUP_CHARS):
                    texts.append(column[row + len(texts)].as_py() or "")
                    size += len(texts[-1])
                packed = encoder.encode(texts)
                ends = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))
                yield pa.RecordBatch.from_arrays([rest.slice(row, len(texts)), ids], names=["rest", "ids"])
                row += len(texts)

    frame = docs.select(tables.others(docs, text_col).alias("rest"), F.col(text_col).cast("string").alias("text"))
    return frame.mapInArrow(run, f"rest {frame.schema['rest'].dataType.simpleString()}, ids array<int>")


def decode_ids(tokens: DataFrame, vocabulary_path: str, ids_col: str = "ids") -> DataFrame:
    """Every row with the text of its token ids, special tokens included.

    Returns ``rest`` (a struct of all columns, the ids too) and ``text``. Null and
    empty lists read as an empty text, null ids as nothing, and bytes that aren't
    UTF-8 as replacement characters.
    """
    vocabulary = tokens.sparkSession.sparkContext.broadcast(Vocabulary(vocabulary_path).tokens)

    def run(batches):
        spell = vocabulary.value.__getitem__
        for batch in batches:
            for row in range(0, len(batch), 256):
                lists = batch.column(1).slice(row, 256)
                texts = [b"".join(map(spell, ids.values.drop_null().to_pylist())).decode("utf-8", "replace") if ids.is_valid else "" for ids in lists]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, 256), pa.array(texts, pa.string())], names=["rest", "text"])

    frame = tokens.select(tables.others(tokens).alias("rest"), F.col(ids_col).cast("array<int>").alias("ids"))
    return frame.mapInArrow(run, f"rest {frame.schema['rest'].dataType.simpleString()}, text string")
