"""Classes of Unicode characters, as a table for whole arrays of code points."""

from __future__ import annotations

from functools import cache
from itertools import chain

import numpy as np
import regex

OTHER, LETTER, NUMBER, SPACE = range(4)


@cache
def character_classes() -> np.ndarray:
    """The class of every code point."""
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    out = np.zeros(0x110000, dtype=np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, every):
            a, b = (x + (0x800 if x >= 0xD800 else 0) for x in found.span())
            out[a:b] = kind
    return out
