"""Token ids of text columns, by a public tokenizer's vocabulary file."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from isohyet.llm.words import chunks
from isohyet.llm.workers import kept_in_process

END_ID = 1
# Lower-case words of these characters have one form only, and split as PIECE does.
PLAIN = re.compile(r"[!-~à-öø-ÿÀ-ÖØ-Þ]*")
PIECE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zà-öø-ÿß]+|[0-9]|[^a-zà-öø-ÿß0-9]+")
KEPT_PIECES = 500_000
CHUNK_BYTES = 8 << 20
# Words whose ids are put in place at once.
GATHERED = 1 << 15


def default_vocabulary() -> str:
    """Path of the word-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def read_vocabulary(path: str) -> str:
    """The vocabulary file's text, which travels to the tasks with their code."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encodes texts word by word, so that each distinct word part is looked up once.

    The vocabulary is one that lower-cases, drops white space and never merges across it.
    Words with characters outside ``PLAIN``, and texts that hold a special token's text,
    take the tokenizer's own whole path. Either way the ids equal those of the whole text.
    """

    def __init__(self, vocabulary: str):
        self.kept_pieces = KEPT_PIECES
        self.whole = Tokenizer.from_str(vocabulary)
        self.model = self.whole.model
        self.to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.pieces: dict[str, bytes] = {}
        self.special = [t.content.lower() for t in self.whole.get_added_tokens_decoder().values()]

    def _piece(self, piece: str) -> bytes:
        shown = piece if piece.isascii() else self.to_bytes.pre_tokenize_str(piece)[0][0]
        ids = np.array([t.id for t in self.model.tokenize(shown)], dtype=np.uint32).tobytes()
        if len(self.pieces) >= self.kept_pieces:
            self.pieces.clear()
        self.pieces[piece] = ids
        return ids

    def _word(self, word: str) -> bytes:
        known = self.pieces.get(word)
        if known is not None:
            return known
        if PLAIN.fullmatch(word):
            get = self.pieces.get
            return b"".join([get(p) or self._piece(p) for p in PIECE.findall(word.lower())])
        return self._whole(word)

    def _whole(self, text: str) -> bytes:
        return np.array(self.whole.encode(text, add_special_tokens=False).ids, dtype=np.uint32).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, ``END_ID`` after each, and their offsets.

        A null text counts as empty and so has the end id alone.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        lowered = pc.ascii_lower(texts)
        odd = np.zeros(len(texts), dtype=bool)
        for special in self.special:
            odd |= pc.match_substring(lowered, special).to_numpy(zero_copy_only=False)
        lists = pc.ascii_split_whitespace(pc.if_else(pa.array(odd), "", lowered))
        words = lists.flatten().dictionary_encode()
        found = [self._word(w) for w in words.dictionary.to_pylist()]
        found.append(np.array([END_ID], dtype=np.uint32).tobytes())  # a word for the end of each text
        rare = np.flatnonzero(odd)
        found.extend(self._whole(texts[int(i)].as_py()) for i in rare)

        counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        del lists, lowered
        ends = np.cumsum(counts + 1)
        order = np.full(ends[-1] if len(ends) else 0, len(words.dictionary), dtype=np.int64)
        inner = np.ones(len(order), dtype=bool)
        inner[ends - 1] = False
        order[inner] = words.indices.to_numpy(zero_copy_only=False)
        # An odd text was split as "", which is one empty word: its whole encoding goes there.
        order[ends[rare] - 2] = len(words.dictionary) + 1 + np.arange(len(rare))

        values = np.frombuffer(b"".join(found), dtype=np.uint32)
        lengths = np.fromiter((len(x) // 4 for x in found), dtype=np.int64, count=len(found))
        firsts = np.cumsum(lengths) - lengths
        taken = lengths[order]
        places = np.concatenate([[0], np.cumsum(taken)])
        ids = np.empty(places[-1], dtype=np.uint32)
        for a in range(0, len(order), GATHERED):  # in small parts, which stay in the processor's cache
            b = min(a + GATHERED, len(order))
            at = np.repeat(firsts[order[a:b]] - places[a:b], taken[a:b])
            at += np.arange(places[a], places[b])
            ids[places[a] : places[b]] = values[at]
        return ids, np.concatenate([[0], places[ends]])


def encoder_name(vocabulary: str) -> str:
    """The name under which a Python process keeps the encoder for ``vocabulary`` and its known words."""
    return f"encoder {zlib.crc32(vocabulary.encode())}"


def encoded_texts(
    batches: Iterator[pa.RecordBatch],
    vocabulary: str,
    text: str,
    chunk_bytes: int = CHUNK_BYTES,
    kept_pieces: int = KEPT_PIECES,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of rows with the ids and offsets of their texts.

    Words are looked up once in each run, and up to ``kept_pieces`` word parts are remembered from
    run to run, so lower values of either take more time and less memory.
    """
    encoder = kept_in_process(encoder_name(vocabulary), lambda: WordEncoder(vocabulary))
    encoder.kept_pieces = kept_pieces
    for batch in batches:
        for part in chunks(batch, text, chunk_bytes):
            yield part, *encoder.encode(part[text])
