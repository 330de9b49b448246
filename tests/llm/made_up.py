"""Texts made up for the tests."""

import random

WORDS = {"north": "the river runs past old mill and town with stone bridge over cold water".split(),
         "south": "el río pasa por viejo molino y pueblo con puente de piedra sobre agua fría".split()}


def text(rng: random.Random, words: int, kind: str = "north") -> str:
    return " ".join(rng.choice(WORDS[kind]) + rng.choice(WORDS[kind]) * (rng.random() < 0.4) for _ in range(words))


ODD = [None, "", " ", "\n\n", "one", "a b c d", "ÄÖ | ü\n\nÄÖ | ü", "x " * 40, "#*$%&|<>", "日本 語"]
