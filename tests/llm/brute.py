"""Plain single-machine versions of what the operators compute, for small made-up inputs."""

from __future__ import annotations

import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower_ascii(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def shingles(text: str | None, size: int) -> set:
    w = WORD.findall(lower_ascii(text or ""))
    return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def components(texts: dict[int, str | None], size: int, percent: int) -> dict[int, int]:
    sets = {i: shingles(t, size) for i, t in texts.items()}
    group = {i: i for i in texts}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(i for i in texts if sets[i])
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                group[max(x, y)] = min(x, y)
    return {i: root(i) for i in texts}


def link_counts(texts: dict[int, str | None], size: int, percent: int) -> dict[int, int]:
    sets = {i: shingles(t, size) for i, t in texts.items()}
    return {i: sum(i != k and bool(a) and 100 * len(a & b) >= percent * len(a | b) for k, b in sets.items()) for i, a in sets.items()}
