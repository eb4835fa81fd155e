"""Synthetic text generators for tests."""

from __future__ import annotations

from random import Random

_SYLLABLES = "ka lo mi ren tu sa vé nor di ßel pa qui on est bra zu".split()


def generate_text(num_words: int, seed: int) -> str:
    rng = Random(seed)
    syllables = (rng.choices(_SYLLABLES, k=rng.randint(1, 4)) for _ in range(num_words))
    return " ".join(map("".join, syllables))


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text`` with new ones."""
    words = text.split()
    for index in Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)
