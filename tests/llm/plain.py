"""Plain-Python statements of what the corpus operators return, for small inputs."""

from __future__ import annotations

import re
from collections import Counter

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def windows(words, size):
    return [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]


def covered(starts, size):
    return set().union(*(range(i, i + size) for i in starts)) if starts else set()


def groups(items, linked):
    """Each item's group, as the least item that links lead to."""
    to = {i: i for i in items}
    for a in items:
        for b in items:
            if a < b and linked(a, b) and to[a] != to[b]:
                low, high = sorted((to[a], to[b]))
                to = {i: low if t == high else t for i, t in to.items()}
    return to


def repeated_bytes(texts, size):
    """For each text (as bytes), which of its bytes lie in a string of ``size`` that starts elsewhere too."""
    found = Counter(t[i:i + size] for t in texts for i in range(len(t) - size + 1))
    return [covered([i for i in range(len(t) - size + 1) if found[t[i:i + size]] > 1], size) for t in texts]
