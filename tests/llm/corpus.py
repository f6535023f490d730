"""Small made-up documents with odd rows, and plain versions of the rules they are tested against."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, size long, blob string, marks string"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sample(seed: int = 1) -> list[tuple]:
    """Invented texts: copies, edited copies, shared passages, loops, NULLs, white space only, one word, other scripts."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghijklé", k=rng.randint(1, 9))) for _ in range(400)]
    make = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage, base = make(60), make(200)
    texts: list[str | None] = [None, "", " \n\t ", "one", "One", "two words", "漢字 é x y  z", "a b " * 60, "x " * 200, "\n".join(["same line here."] * 9)]
    for _ in range(25):
        texts.append(" ".join(make(rng.randint(1, 150))))
    for _ in range(6):
        texts.append(" ".join(make(30) + passage + make(20)))
    for i in range(12):
        edited = list(base)
        for _ in range(i // 2):
            edited[rng.randrange(200)] = "edited"
        texts.append(("  " if i % 2 else "\n").join(edited))
    texts.append(" ".join(make(30_000)))
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["hot", "hot", "hot", "rare", None]), 7, "own", None) for i, t in enumerate(texts)]
    return rows + [(100 + i, t, "en", "hot", None, None, "m") for i, t in enumerate(texts[::3])]
