"""Invented prose for the tests."""

import random


def prose(seed: int, n_words: int) -> str:
    """Invented words, common ones more often, with line breaks and punctuation."""
    rng = random.Random(seed)
    common = ["the", "of", "to", "and", "an", "thing", "É", "straße"]
    words = [rng.choice(common) if rng.random() < 0.5 else "".join(rng.choices(["ra", "ti", "on", "ed", "é", "Sh"], k=3)) for _ in range(n_words)]
    return "".join(w + rng.choice([" ", " ", " ", ", ", ".\n", "  "]) for w in words)
