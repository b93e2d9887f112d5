"""Plain restatements of what the corpus operators find, for small inputs."""

import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})


def words(text):
    return WORD.findall(text or "")


def in_repeats(found, size, counts):
    """Which words lie in a window of ``size`` words that ``counts`` has at least twice."""
    marks = [False] * len(found)
    for i in range(len(found) - size + 1):
        if counts[tuple(found[i : i + size])] > 1:
            marks[i : i + size] = [True] * size
    return marks


def windows(found, size):
    return Counter(tuple(found[i : i + size]) for i in range(len(found) - size + 1))


def groups(keys, linked):
    """Smallest key reachable from each key over pairs for which ``linked`` holds."""
    root = {k: k for k in keys}

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in keys:
        for b in keys:
            if a < b and linked(a, b):
                x, y = top(a), top(b)
                root[max(x, y)] = min(x, y)
    return {k: top(k) for k in keys}
