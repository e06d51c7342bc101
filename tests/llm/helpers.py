"""Plain restatements of what the text operators do, for comparison on small rows."""

from __future__ import annotations

import re


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def shingles(text: str | None, n: int) -> frozenset:
    words = spaced_words(text)
    return frozenset(tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))) if words else frozenset()


def smallest_reachable(ids: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    """The smallest id that each one is connected with."""
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least
