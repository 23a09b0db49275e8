"""Byte-pair encoding and decoding of texts as streams, in memory that does not grow with the text.

A text is encoded window by window.  Before a space that follows a letter or digit the tokens so far are settled, so
windows end there.  A stretch without such a place is streamed through the merge list itself: whatever follows, the
token that crosses the window's end starts at most one longest token before it, so the tokens on which the encodings
up to all those places agree are settled.  The length of the merge list's longest token is thus a sufficient lookahead.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer, pre_tokenizers

WINDOW = 1 << 16
MEMO_WORDS, MEMO_CHARS = 1 << 18, 40  # words whose tokens a task remembers, and the longest of them
_SETTLED = re.compile(r"(?<=[^\W_]) (?=[^\W_])")
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
_LETTERS = re.compile(f"[ ]?[{_LATIN}]+")  # a word that no pre-tokenizer parts
_WORD_START = re.compile(  # before a space and a word, before and after a line break, before punctuation
    # The next character is looked at first, as it rules out most places.
    rf"(?=[ .,;:!?\n])(?:(?=[ ][^\W_])(?:(?<=[^\W_])|(?<=[.,;:!?]))|(?![ ])(?<=[0-9{_LATIN}]))|(?<=\n)(?<=[0-9{_LATIN}]\n)(?=[^\W_])")


class ByteBpe:
    """A byte-level BPE vocabulary file as an encoder and decoder of streams."""

    def __init__(self, definition: str, window: int = WINDOW):
        self.tokenizer, self.window = Tokenizer.from_str(definition), window
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.special = special
        self.split_special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        plain = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = lambda text: plain.pre_tokenize_str(text)[0][0]
        byte_of = {self.letters(chr(b)): b for b in range(128)}
        for b in range(128, 2048):  # every lead and continuation byte of the two-byte characters
            byte_of |= dict(zip(self.letters(chr(b)), chr(b).encode(), strict=True))
        for char in map(chr, (*range(0x800, 0xD800, 0x400), 0xE000, 0xF000, 0x10000, 0x40000, 0x80000, 0xC0000, 0x100000)):
            byte_of |= dict(zip(self.letters(char), char.encode(), strict=True))
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ids = list(range(max(vocabulary.values()) + 1))  # one object for each id, however many words have it
        self.decimals, self.bytes = [str(i) for i in self.ids], {}
        for token, i in vocabulary.items():
            known = token not in special and all(c in byte_of for c in token)
            self.bytes[i] = bytes(byte_of[c] for c in token) if known else token.encode()
        self.lookahead = max(len(t) for t in self.tokenizer.get_vocab(with_added_tokens=False))
        self.letter_of = {b: c for c, b in byte_of.items()}
        self.by_word = not any(_LETTERS.fullmatch(t) or _WORD_START.search(t) for t in special)
        self.memo: dict[str, tuple[int, ...]] = {}

    def windows(self, text: str) -> Iterator[str]:
        """Consecutive parts of the text that can be encoded by themselves."""
        start = 0
        while len(text) - start > self.window:
            found = _SETTLED.search(text, start + self.window)
            if not found:
                break
            yield text[start : found.start()]
            start = found.start()
        yield text[start:]

    def encode(self, text: str) -> Iterator[list[int]]:
        """The ids of the text, a list for each settled part."""
        for part in self.windows(text):
            if len(part) <= 4 * self.window:
                yield self._encode_words(_WORD_START.split(part) if self.by_word else [part])
                continue
            for piece in self.split_special.split(part) if self.split_special else [part]:
                if piece in self.special:
                    yield [self.special[piece]]
                elif piece:
                    for run, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(piece):
                        yield from self._encode_run(run)

    def _encode_words(self, words: list[str]) -> list[int]:
        """The ids of words that are settled each by itself.  Frequent words are encoded once."""
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
        new, mixed, tokenize, known = set(words).difference(self.memo), [], self.tokenizer.model.tokenize, self.ids
        for word in new:
            if _LETTERS.fullmatch(word):
                self.memo[word] = tuple([known[t.id] for t in tokenize(word.encode().decode("latin-1").translate(self.letter_of))])
            else:
                mixed.append(word)
        for word, encoding in zip(mixed, self.tokenizer.encode_batch_fast(mixed, add_special_tokens=False), strict=True):
            self.memo[word] = tuple([known[i] for i in encoding.ids])
        ids = list(chain.from_iterable(map(self.memo.__getitem__, words)))
        for word in new:
            if len(word) > MEMO_CHARS:
                del self.memo[word]
        return ids

    def _encode_run(self, run: str) -> Iterator[list[int]]:
        model, start, size = self.tokenizer.model, 0, self.window
        ids = lambda end: [t.id for t in model.tokenize(run[start:end])]
        while len(run) - start > size:
            settled = ids(start + size)
            for end in range(start + size - self.lookahead, start + size):
                other = ids(end)
                same = next((k for k, (a, b) in enumerate(zip(settled, other, strict=False)) if a != b), len(other))
                settled = settled[:same]
            if settled:
                yield settled
                start, size = start + sum(len(self.bytes[i]) for i in settled), self.window
            else:
                size *= 2
        yield ids(len(run))

    def decode(self, ids: Iterable[list[int]]) -> Iterator[str]:
        """The text of the ids, a part for each list.  Bytes that end inside a character wait for the next list."""
        decoder, known = codecs.getincrementaldecoder("utf-8")("replace"), self.bytes
        for part in ids:
            yield decoder.decode(b"".join([known[i] for i in part]))
        yield decoder.decode(b"", True)


_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def _mapper(definition: str, window: int, row: Callable[[ByteBpe, str], tuple], names: list[str], types: list[pa.DataType], dropped=()):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        bpe = ByteBpe(definition, window)
        for batch in batches:
            rows = [row(bpe, text.as_py() or "") for text in batch.column("text")]
            columns = list(zip(*rows, strict=True)) if rows else [[] for _ in types]
            kept = [(n, batch.column(n)) for n in batch.schema.names if n not in dropped]
            made = [(n, pa.array(c, t)) for n, c, t in zip(names, columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([c for _, c in kept + made], names=[n for n, _ in kept + made])
    return run


def read_definition(vocabulary: str) -> str:
    """The tokenizer file's text, read once where the job is planned and sent to the tasks."""
    with open(vocabulary, encoding="utf-8") as file:
        return json.dumps(json.load(file))


def _digest(bpe: ByteBpe, text: str) -> tuple[int, str, str]:
    count, ids_hash, text_hash, decimals = 0, hashlib.sha256(), hashlib.sha256(), bpe.decimals

    def noted() -> Iterator[list[int]]:
        nonlocal count
        for part in bpe.encode(text):
            if part:
                ids_hash.update(("," * (count > 0) + ",".join([decimals[i] for i in part])).encode())
                count += len(part)
                yield part

    for part in bpe.decode(noted()):
        text_hash.update(part.encode())
    return count, ids_hash.hexdigest(), text_hash.hexdigest()


def token_digests(docs: DataFrame, vocabulary: str, window: int = WINDOW) -> DataFrame:
    """Encodes and decodes every text of ``docs`` (doc_id, text): doc_id, n_tokens, ids_sha256, decoded_sha256.

    ids_sha256 is the hash of the decimal ids joined by commas, decoded_sha256 that of the decoded text in UTF-8.  A
    null text counts as empty and has no tokens.  Repeated rows give repeated results; further columns are ignored.
    """
    names, types = ["n_tokens", "ids_sha256", "decoded_sha256"], [pa.int64(), pa.string(), pa.string()]
    run = _mapper(read_definition(vocabulary), window, _digest, names, types, dropped=("text",))
    return docs.select("doc_id", "text").mapInArrow(run, _SCHEMA)


def encoded(docs: DataFrame, vocabulary: str, window: int = WINDOW) -> DataFrame:
    """``docs`` with a column token_ids, which replaces one of that name; an empty or null text has an empty list."""
    docs = docs.drop("token_ids")
    row = lambda bpe, text: ([i for part in bpe.encode(text) for i in part],)
    run = _mapper(read_definition(vocabulary), window, row, ["token_ids"], [pa.list_(pa.int32())])
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("token_ids", T.ArrayType(T.IntegerType()))]))


def decoded(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, text) for each row of ``tokens`` (doc_id, token_ids); null ids give an empty text."""
    definition = read_definition(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(definition)
        for batch in batches:
            texts = ["".join(bpe.decode([ids or []])) for ids in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return tokens.select("doc_id", "token_ids").mapInArrow(run, "doc_id long, text string")
