"""Small documents made up for the tests, with nulls, copies and ties."""

from __future__ import annotations

import random

WORDS = "river stone cloud maple winter engine paper signal garden copper velvet harbor".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(400)) for _ in range(n))


BOILERPLATE = "  This line is repeated at the foot of Every page of the site.  "
ITEM = prose(99, 24)
PASSAGE = prose(98, 60)


def rows() -> list[tuple]:
    long = prose(1, 400)
    near = " ".join(w if i % 80 else "changed" for i, w in enumerate(long.split()))
    texts = [long, near, long, prose(2, 90) + "\n" + BOILERPLATE, None, "", "one", prose(3, 30) + " " + ITEM + " " + prose(4, 30),
             prose(5, 40) + " " + PASSAGE, PASSAGE + " " + prose(6, 3000)]
    texts += [prose(10 + i, 60) + "\n" + BOILERPLATE.upper() + "\n" + prose(40 + i, 20) for i in range(5)]
    found = [(10 * i + 1, t) for i, t in enumerate(texts)]
    return [*found, found[3], (None, prose(7, 80)), (None, None)]
