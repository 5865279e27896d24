"""Plain-Python statements of the neighbor rules, for comparison in tests."""

from collections import Counter


def halt(t):
    for i in range(len(t)):
        if t[i] in t[i + 1:]:
            return i
    return None


def pairs(t, rule, w=3):
    """(pos, item, neighbor) co-occurrences of one sequence."""
    n = len(t)
    out = []
    h = halt(t)
    for i in range(n):
        if rule == "window":
            for j in range(i + 1, min(n, i + w + 1)):
                out.append((i, t[i], t[j]))
            continue
        if rule == "halt_on_repeat" and h is not None and i > h:
            continue
        for j in range(i + 1, n):
            if t[j] == t[i]:
                break
            out.append((i, t[i], t[j]))
    return out


def all_pairs(seqs, rule, w=3):
    return sorted((s, p, a, b) for s, t in seqs.items() for p, a, b in pairs(t, rule, w))


def frequencies(seqs, rule, w=3):
    cnt = Counter((a, b) for _, _, a, b in all_pairs(seqs, rule, w))
    tot = Counter()
    for (a, _), c in cnt.items():
        tot[a] += c
    return {(a, b): (c, tot[a], c / tot[a]) for (a, b), c in cnt.items()}
