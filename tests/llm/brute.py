"""Plain Python versions of text measures, for comparison on small rows."""

import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fold(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def shingle_set(text, width=5):
    words = WORD.findall(fold(text))
    if not words:
        return set()
    return {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))}


def components(ids, links):
    """The least id reachable from each id."""
    part = {x: x for x in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(part[a], part[b])
            if part[a] != low or part[b] != low:
                part[a] = part[b] = low
                changed = True
    return part
