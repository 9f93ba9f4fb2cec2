"""Plain Python versions of the corpus operators, for comparison on small tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

BLANK_WORD = re.compile(r"[^\x20\x09-\x0D]+")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SMALL = {i: i + 32 for i in range(65, 91)}


def small(text: str | None) -> str:
    return (text or "").translate(SMALL)


def quality(text: str | None) -> tuple:
    text = text or ""
    words = BLANK_WORD.findall(text)
    seen, repeats = set(), 0
    for line in text.split("\n"):
        if BLANK_WORD.search(line):
            repeats += line in seen
            seen.add(line)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(covered), failed)


def matches(docs: list[tuple], items: list[tuple], window: int = 13) -> dict:
    """n_words, n_hit, item ids by document id."""
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = WORD.findall(small(text))
        if words:
            size = min(window, len(words))
            for i in range(len(words) - size + 1):
                windows.setdefault(tuple(words[i:i + size]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    out = {}
    for doc, text in docs:
        words, hit, found = WORD.findall(small(text)), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if names := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    found |= names
        out[doc] = (len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(),
                    len(hit) > 0 and 20 * len(hit) >= len(words))
    return out


def licenses(text: str | None) -> tuple:
    words = WORD.findall(small(text))
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    places = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))


def near_groups(docs: list[tuple], shingle: int, percent: int = 80) -> dict:
    """n_shingles and component by document id, from all pairs."""
    sets = {}
    for doc, text in docs:
        words = BLANK_WORD.findall(small(text))
        size = min(shingle, len(words))
        sets[doc] = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()
    component = {doc: doc for doc in sets}

    def find(doc):
        while component[doc] != doc:
            doc = component[doc]
        return doc

    by_shingle: dict[tuple, list] = {}
    for doc, shingles in sets.items():
        shared = Counter(other for s in shingles for other in by_shingle.get(s, ()))
        for other, n in shared.items():
            if 100 * n >= percent * (len(shingles) + len(sets[other]) - n):
                a, b = sorted((find(doc), find(other)))
                component[b] = a
        for s in shingles:
            by_shingle.setdefault(s, []).append(doc)
    return {doc: (len(sets[doc]), find(doc)) for doc in sets}


def repeats(docs: list[tuple], size: int = 100) -> dict:
    """n_bytes, n_removed, n_spans, sha256 of what stays by document id; documents in order of id."""
    seen, out = set(), {}
    for doc, text in sorted(docs):
        data = (text or "").encode()
        cut = bytearray(len(data))
        for i in range(len(data) - size + 1):
            piece = data[i:i + size]
            if piece in seen:
                cut[i:i + size] = b"\x01" * size
            seen.add(piece)
        kept = bytes(b for b, c in zip(data, cut) if not c)
        out[doc] = (len(data), sum(cut), len(re.findall(rb"\x01+", bytes(cut))), hashlib.sha256(kept).hexdigest())
    return out
