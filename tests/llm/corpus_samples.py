"""Texts made up for the tests."""

import random


def prose(seed, words=120):
    """Repeatable text without repeated runs of words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(2, 8)))
                    for _ in range(words))


# Rows that any text operator must take: no text, no id, no words, odd characters, repeats.
ODD = [(1, None), (2, ""), (3, " \n\t "), (None, "text without an id"), (5, "?!"), (6, "é　漢字 😀"),
       (7, "same words here"), (7, "same words here"), (8, "x" * 300_000), (9, "a b " * 60_000)]
