"""Small made-up corpora for the tests of the corpus operators."""

from __future__ import annotations

import random


def words(seed: int, n: int, vocabulary: int = 3000) -> list[str]:
    """n made-up words."""
    r = random.Random(seed)
    return ["".join(r.choice("bcdfglmnprst") + r.choice("aeiou") for _ in range(1 + k % 3)) for k in (r.randrange(vocabulary) for _ in range(n))]


#: Made-up texts with odd content: missing, empty, no words, one word, odd white space, emoji, a lone very long word.
ODD_TEXTS = [None, "", "   ", "!!! ... ???", "a", "A", "x\ty\n\n  z \r\n", "it's we'll I'd 'tis 12,5 %", "日本語 テキスト 😀😀 é è",
             "a" * 3000, "    end  ", "\x1c!\x1c! a\x1db", "to " * 500]
