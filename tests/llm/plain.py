"""Plain versions of the corpus queries' results, for comparison on small tables."""

import hashlib
import re
from collections import Counter, defaultdict

SPACED = rb"[^\x20\x09-\x0D]+"
PLAIN = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def spaced(text):
    return re.findall(SPACED, (text or "").encode())


def folded(text):
    return re.findall(PLAIN, (text or "").encode().lower())


def secrets(text):
    """n_assign, n_access, n_hex, base_sha256"""
    text, found = text or "", []
    assign = r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for rank, (kind, pattern, good) in enumerate((("assign", assign, lambda m: len(m[2]) >= 6),
                                                  ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
                                                  ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 24))):
        found += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text) if good(m)]
    found.sort()
    count = Counter(kind for *_, kind in found)
    return (*(count[k] for k in ("assign", "access", "hex")), sha(",".join(f"{k}:{s}:{e}" for s, _, e, k in found)))


def contamination(text, items, window=10):
    """n_words, n_hit, n_items, items_sha256, contaminated"""
    words, hit, found = folded(text), set(), set()
    places = defaultdict(list)
    for n in range(1, window + 1):
        for i in range(len(words) - n + 1):
            places[tuple(words[i:i + n])].append(i)
    for item, item_text in items:
        wanted = folded(item_text)
        n = min(window, len(wanted))
        for i in range(len(wanted) - n + 1 if n else 0):
            for at in places.get(tuple(wanted[i:i + n]), ()):
                hit |= set(range(at, at + n))
                found.add(str(item))
    return len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)


def statistics(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed"""
    text = text or ""
    words = spaced(text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(runs)
    repeated = {j for i, run in enumerate(runs) if times[run] > 1 for j in range(i, i + 3)}
    lines = [line for line in text.split("\n") if spaced(line)]
    n, r = len(words), len(repeated)
    return (n, sum(len(w.decode()) for w in words), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), r,
            n < 50 or 100 * r > 50 * n)


def phrases(text):
    """n_words, n_base, first_word, last_word, base_labels"""
    words, starts, labels = folded(text), [], set()
    for phrase, label in ((b"cc by", "cc-by"), (b"general public license", "gpl"), (b"all rights reserved", "reserved")):
        wanted = phrase.split()
        at = [i for i in range(len(words)) if words[i:i + len(wanted)] == wanted]
        starts += at
        labels |= {label} if at else set()
    return len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels))


def without_repeats(docs, tokens_of, length, joiner):
    """Per row of (doc_id, text): tokens, removed tokens, removed runs, hash of the rest."""
    owner = {}
    for doc, text in docs:
        tokens = tokens_of(text)
        for i in range(len(tokens) - length + 1):
            key = joiner.join(tokens[i:i + length])
            owner[key] = min(doc, owner.get(key, doc))
    for doc, text in docs:
        tokens, gone = tokens_of(text), set()
        for i in range(len(tokens) - length + 1):
            if owner[joiner.join(tokens[i:i + length])] < doc:
                gone |= set(range(i, i + length))
        runs = sum(1 for i in gone if i - 1 not in gone)
        yield doc, len(tokens), len(gone), runs, sha(joiner.join(t for i, t in enumerate(tokens) if i not in gone))


def linked_groups(docs, similarity=80):
    """Per row of (doc_id, text): size of its set of 5-word shingles, smallest reachable doc_id."""
    sets = []
    for doc, text in docs:
        words = re.findall(SPACED, (text or "").encode().lower())
        n = min(5, len(words))
        sets.append((doc, {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()))
    group = {doc: doc for doc, _ in sets}

    def find(x):
        while group[x] != x:
            x = group[x]
        return x

    by_shingle = defaultdict(list)
    for i, (_, found) in enumerate(sets):
        for shingle in found:
            by_shingle[shingle].append(i)
    for i, (doc, found) in enumerate(sets):
        shared = Counter(j for shingle in found for j in by_shingle[shingle] if j > i)
        for j, n in shared.items():
            if 100 * n >= similarity * (len(found) + len(sets[j][1]) - n):
                a, b = sorted((find(doc), find(sets[j][0])))
                group[b] = a
    return [(doc, len(found), find(doc)) for doc, found in sets]
