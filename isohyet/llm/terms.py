"""Terms of text columns: runs of letters, or letters and digits, for use inside Arrow tasks.

Characters beyond ASCII always belong to a term; of ASCII only letters do, and digits where
asked for. A-Z are lower-cased and nothing else is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from isohyet.llm.words import split_words

LETTERS = b"abcdefghijklmnopqrstuvwxyz"
DIGITS = b"0123456789"


def _spaced(kept: bytes) -> bytes:
    """A table for ``bytes.translate`` that puts a space for each ASCII character not ``kept``."""
    return bytes(b if b > 127 or b in kept else 32 for b in range(256))


ONLY_LETTERS = _spaced(LETTERS + LETTERS.upper())
LETTERS_AND_DIGITS = _spaced(LETTERS + LETTERS.upper() + DIGITS)


def split_terms(texts: pa.Array, table: bytes) -> tuple[pa.StringArray, np.ndarray]:
    """All terms of ``texts`` in order, and where each text's terms start and end.

    Every byte of a character beyond ASCII is above 127, so texts can be cut byte by byte.
    Null texts have no terms.
    """
    filled = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = filled.buffers()
    spaced = pa.py_buffer((data.to_pybytes() if data else b"").translate(table))
    return split_words(pa.LargeStringArray.from_buffers(len(filled), offsets, spaced, offset=filled.offset))
