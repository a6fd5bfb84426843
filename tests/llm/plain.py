"""Plain Python versions of the corpus operators, for comparison on few rows."""

from __future__ import annotations

import hashlib
import re
from itertools import combinations

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def words(text: str | None) -> list[str]:
    return WORD.findall(lower(text))


def components(nodes, links) -> dict:
    """The least node reachable from each node."""
    root = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


def contamination(docs: dict, items: dict, size: int) -> dict:
    """doc -> (words, hit words, items)"""
    windows = {}
    for item, text in items.items():
        held = words(text)
        for at in range(max(1, len(held) - size + 1)) if held else ():
            windows.setdefault(tuple(held[at : at + size]), set()).add(item)
    lengths = {len(window) for window in windows}
    result = {}
    for doc, text in docs.items():
        held, hit, found = words(text), set(), set()
        for at in range(len(held)):
            for length in lengths:
                window = tuple(held[at : at + length])
                if len(window) == length and window in windows:
                    hit |= set(range(at, at + length))
                    found |= windows[window]
        result[doc] = (len(held), len(hit), found)
    return result


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + at % 2) for at, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def personal(text: str | None) -> list[tuple[str, int, int]]:
    """Valid matches by format, in order of kind and place."""

    def digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    formats = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [(kind, m.start(), m.end()) for kind, (pattern, valid) in formats.items() for m in re.finditer(pattern, text or "") if valid(m[0])]


def span_digest(text: str | None) -> str:
    return hashlib.sha256(",".join(f"{k}:{b}:{e}" for k, b, e in personal(text)).encode()).hexdigest()


def shingles(text: str | None, size: int) -> set:
    held = [word for word in re.split(r"[\x20\x09-\x0D]+", lower(text)) if word]
    return {tuple(held[at : at + size]) for at in range(max(1, len(held) - size + 1))} if held else set()


def duplicates(docs: dict, size: int, percent: int) -> dict:
    """doc -> (shingles, component)"""
    sets = {doc: shingles(text, size) for doc, text in docs.items()}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    root = components(sets, links)
    return {doc: (len(held), root[doc]) for doc, held in sets.items()}


def phrase_places(text: str | None, phrases: dict[str, str]) -> list[tuple[int, str]]:
    held = words(text)
    return sorted((at, label) for phrase, label in phrases.items() for at in range(len(held)) if held[at : at + len(phrase.split())] == phrase.split())


def url_verdict(url: str | None, rules: dict[str, str]) -> tuple:
    """(host, path, rule)"""
    after = url.split("://", 1)[1] if url and "://" in url else ""
    plain = re.split("[?#]", after)[0]
    host, slash, path = plain.partition("/")
    host, path = lower(host), slash + path
    fits = [rule for rule in rules if (host == (site := rule.partition("/")[0]) or host.endswith("." + site)) and path.startswith(rule[len(site) :])]
    return host, path, max(fits, key=len, default=None)
