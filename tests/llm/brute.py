"""What the text operators return, stated in plain Python over all rows at once."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def passages(docs, window=35):
    """``(n_words, n_removed, text)`` for each of the (id, text) rows."""
    split = [words(t) for _, t in docs]
    seen = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for w in split:
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i:i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def shingle_set(text):
    low = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(low[i:i + 5]) for i in range(max(1, len(low) - 4))} if low else set()


def near_groups(docs, percent=80):
    """id -> (shingles, smallest linked id), comparing every pair that shares a shingle."""
    sets = {i: shingle_set(t) for i, t in docs}
    root, holders = {i: i for i in sets}, defaultdict(list)

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, s in sets.items():
        for shingle in s:
            holders[shingle].append(i)
    for i, s in sets.items():
        shared = Counter(j for shingle in s for j in holders[shingle] if j < i)
        for j, n in shared.items():
            if 100 * n >= percent * (len(s) + len(sets[j]) - n):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


def copies(docs):
    """id -> (keep_id, group_size, sha256) of texts that agree without white space."""
    groups = defaultdict(list)
    for i, t in docs:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    return {i: (min(g)[1], len(g), hashlib.sha256(content.encode()).hexdigest())
            for content, g in groups.items() for _, i in g}


def quality(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    w = words(text)
    seen, repeated = Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2)), set()
    for i in range(len(w) - 2):
        if seen[tuple(w[i:i + 3])] > 1:
            repeated.update(range(i, i + 3))
    lines = [x for x in (text or "").split("\n") if words(x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def mix_targets(sizes, weights=(5, 2, 1), limit=3.0):
    """Target of each source: shares by weight, capped ones giving their excess to the others."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(limit * sizes[s] for s in full)
        open_ = sum(weight[s] for s in names if s not in full)
        target = {s: limit * sizes[s] if s in full else left * weight[s] / open_ for s in names}
        above = {s for s in names if s not in full and target[s] > limit * sizes[s]}
        if not above:
            return target
        full |= above
