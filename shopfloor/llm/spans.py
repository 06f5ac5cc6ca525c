"""A semi-Markov conditional random field that finds personal data the fixed patterns miss.

It scores whole candidate spans, not single tokens: how many digits a span has,
whether it is one word, what stands before it.  Dynamic programming over spans of
bounded length picks boundaries and kinds together.
"""

from __future__ import annotations

import random
import re
from functools import lru_cache

import numpy as np

OUTSIDE = 0
KINDS = ("outside", "email", "ip", "card", "phone", "secret")
MAX_TOKENS = 9

_TOKEN = re.compile(r"[^\W_]+|\S")
_CUES = (re.compile(r"mail|contact", re.I), re.compile(r"\b(ip|host|server|addr)", re.I),
         re.compile(r"card|visa|pay", re.I), re.compile(r"phone|call|tel|fax", re.I),
         re.compile(r"token|secret|passw|key|auth", re.I))


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _features(text: str, start: int, end: int) -> list[float]:
    span, before, after = text[start:end], text[max(0, start - 24):start], text[end:end + 1]
    digits = re.sub(r"\D", "", span)
    n, letters = len(digits), sum(c.isalpha() for c in span)
    return [1, n == 0, 1 <= n <= 3, 4 <= n <= 7, 8 <= n <= 12, 13 <= n <= 15, 16 <= n <= 19, n > 19, letters == 0,
            bool(letters and n), " " in span or "\n" in span, bool(re.fullmatch(r"[0-9a-fA-F]{20,}", span)),
            bool(re.fullmatch(r"[0-9A-Za-z]{16,}", span)) and n > 2 and letters > 2,
            "@" in span or bool(re.search(r"\W(at|AT)\W", span)), bool(re.search(r"\w(\.|\W(dot|DOT)\W+)[A-Za-z]+$", span)),
            bool(re.fullmatch(r"\d{1,3}([.,]\s?\d{1,3}){3}", span)), bool(re.fullmatch(r"\d{4}([ -]?\d{4}){3}", span)),
            span[0] in "+(", not (span[0].isalnum() or span[0] in "+("), not span[-1].isalnum(),
            before[-1:].isalnum() or before[-1:] in tuple("+.-@"), after.isalnum() or after == "@",
            before[-1:] in tuple("\"'=:"), *(bool(cue.search(before)) for cue in _CUES)]


def _lattice(text: str) -> tuple[list[tuple[int, int]], np.ndarray, np.ndarray]:
    """The tokens, and for each span of up to MAX_TOKENS tokens its ends (first, after last) and features."""
    tokens = [m.span() for m in _TOKEN.finditer(text)]
    ends = [(i, j) for j in range(1, len(tokens) + 1) for i in range(max(0, j - MAX_TOKENS), j)]
    rows = [_features(text, tokens[i][0], tokens[j - 1][1]) for i, j in ends]
    return tokens, np.array(ends, int).reshape(-1, 2), np.array(rows, float).reshape(len(ends), -1)


def _span_scores(ends: np.ndarray, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    scores = features @ weights.T
    scores[:, OUTSIDE] = np.where(ends[:, 1] - ends[:, 0] == 1, 0, -np.inf)  # text outside goes token by token
    return scores


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = np.maximum(values.max(axis=axis), -1e30)
    return top + np.log(np.exp(values - np.expand_dims(top, axis)).sum(axis=axis))


def _expected(ends: np.ndarray, scores: np.ndarray, follow: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The chance of every span and kind, and the expected count of each kind after each other."""
    kinds = len(KINDS)
    enter, leave = np.full((size + 1, kinds), -np.inf), np.full((size + 1, kinds), -np.inf)
    enter[0] = 0
    last = {}
    for j in range(1, size + 1):  # enter[j, k]: all ways up to j that a span of kind k may follow
        at = np.flatnonzero(ends[:, 1] == j)
        last[j] = _log_sum(enter[ends[at, 0]] + scores[at], 0)
        enter[j] = _log_sum(last[j][:, None] + follow, 0)
    leave[size] = 0
    for i in range(size - 1, 0, -1):  # leave[i, k]: all ways on from i after a span of kind k
        at = np.flatnonzero(ends[:, 0] == i)
        leave[i] = _log_sum(follow + _log_sum(scores[at] + leave[ends[at, 1]], 0)[None], 1)
    total = _log_sum(last[size], 0)
    chances = np.exp(enter[ends[:, 0]] + scores + leave[ends[:, 1]] - total)
    pairs = np.zeros((kinds, kinds))
    for i in range(1, size):
        at = np.flatnonzero(ends[:, 0] == i)
        pairs += np.exp(last[i][:, None] + follow + _log_sum(scores[at] + leave[ends[at, 1]], 0)[None] - total)
    return chances, pairs


def _examples(count: int, rng: random.Random) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """Short texts with marked spans. All of them are made up from random words and digits."""
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    word = lambda: "".join(rng.choice(("ta", "re", "li", "no", "es", "ou", "ken", "ra", "th")) for _ in range(rng.randint(1, 4)))
    hexes = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    makers = {
        1: lambda: f"{word()}{rng.choice((' at ', ' (at) ', ' [at] '))}{word()}{rng.choice((' dot ', '.', ' [dot] '))}{rng.choice(('com', 'org', 'net'))}",
        2: lambda: rng.choice((", ", " . ", ",")).join(str(rng.randint(10, 255)) for _ in range(4)),
        3: lambda: rng.choice(("", "", " ", "-")).join(digits(4) for _ in range(4)),
        4: lambda: rng.choice(("({}) {}-{}", "{}-{}-{}", "{} {} {}")).format(digits(3), digits(3), digits(4)),
        5: lambda: rng.choice((hexes, lambda n: hexes(n).upper()))(rng.choice((24, 32, 40))),
    }
    before = {1: ("mail", "contact", ""), 2: ("host", "ip", "server"), 3: ("card", "", "", ""), 4: ("call", "phone", "tel", "fax"),
              5: ('token = "', 'key="', "secret: ", "password=", 'TOKEN = "')}
    plain = (lambda: digits(rng.randint(1, 7)), lambda: f"{digits(1)}.{digits(1)}", lambda: f"version {digits(1)}.{digits(2)}.",
             lambda: f"{rng.randint(1990, 2030)}-{digits(2)}-{digits(2)}", lambda: f"{digits(2)},{digits(3)}.{digits(2)}",
             lambda: word() + digits(2), word, lambda: f"{word()} at {word()}.", lambda: f"{digits(2)}:{digits(2)}",
             lambda: f"{digits(5)}-{digits(4)}", lambda: digits(rng.randint(20, 30)))
    examples = []
    for _ in range(count):
        text, marked = " ".join(word() for _ in range(rng.randint(1, 4))) + " ", []
        kind = rng.randint(0, 5)
        if kind:
            lead = rng.choice(before[kind])
            text += lead + ("" if kind == 5 else " " * bool(lead))
            value = makers[kind]()
            marked.append((len(text), len(text) + len(value), kind))
            text += value + ('"' if lead.endswith('"') else "") + rng.choice(("", ".", ",", "###", "!!"))
        else:
            text += rng.choice(plain)()
        examples.append((text + " " + " ".join(word() for _ in range(rng.randint(1, 4))), marked))
    return examples


@lru_cache(maxsize=1)
def trained(examples: int = 350, rounds: int = 9) -> tuple[np.ndarray, np.ndarray]:
    """Span weights per kind and scores for one kind after another, fitted by gradient ascent."""
    rng, data = random.Random(7), []
    for text, marked in _examples(examples, rng):
        tokens, ends, features = _lattice(text)
        kinds = {(a, b): k for a, b, k in marked}
        places = np.array([kinds.get((tokens[i][0], tokens[j - 1][1]), 0) for i, j in ends])
        inside = [any(a <= s < b for a, b, _ in marked) for s, _ in tokens]
        truth = np.zeros((len(ends), len(KINDS)))
        truth[np.arange(len(ends)), places] = (places > 0) | ((ends[:, 1] - ends[:, 0] == 1) & ~np.array(inside)[ends[:, 0]])
        order = [k for _, k in sorted((ends[r, 0], k) for r, k in zip(*np.nonzero(truth)))]
        pairs = np.zeros((len(KINDS),) * 2)
        np.add.at(pairs, (order[:-1], order[1:]), 1)
        data.append((ends, features, truth, pairs, len(tokens)))
    weights, follow = np.zeros((len(KINDS), data[0][1].shape[1])), np.zeros((len(KINDS),) * 2)
    weights[1:, 0] = -2
    squares, follow_squares = np.full_like(weights, 1e-6), np.full_like(follow, 1e-6)
    for _ in range(rounds):
        rng.shuffle(data)
        for at in range(0, len(data), 20):
            step, turn = -1e-3 * weights, -1e-3 * follow
            for ends, features, truth, pairs, size in data[at:at + 20]:
                chances, expected = _expected(ends, _span_scores(ends, features, weights), follow, size)
                step += (truth - chances).T @ features
                turn += pairs - expected
            step[OUTSIDE] = 0
            squares += step**2
            follow_squares += turn**2
            weights += 0.3 * step / np.sqrt(squares)
            follow += 0.1 * turn / np.sqrt(follow_squares)
    return weights, follow


def best_spans(text: str, weights: np.ndarray, follow: np.ndarray) -> list[tuple[str, int, int]]:
    """The most likely kinds and places of personal data in a short text."""
    tokens, ends, features = _lattice(text)
    if not tokens:
        return []
    scores = _span_scores(ends, features, weights)
    enter, back = np.zeros((len(tokens) + 1, len(KINDS))), {}
    at = 0
    for j in range(1, len(tokens) + 1):
        rows = np.arange(at, at + min(j, MAX_TOKENS))
        at = rows[-1] + 1
        ways = enter[ends[rows, 0]] + scores[rows]
        best = ways.argmax(axis=0)
        top = ways.max(axis=0)
        enter[j] = (top[:, None] + follow).max(axis=0)
        back[j] = (ends[rows, 0][best], (top[:, None] + follow).argmax(axis=0))
    found, j, kind = [], len(tokens), int(top.argmax())
    while j:
        i = int(back[j][0][kind])
        if kind != OUTSIDE:
            found.append((KINDS[kind], tokens[i][0], tokens[j - 1][1]))
        j, kind = i, int(back[i][1][kind]) if i else OUTSIDE
    return found[::-1]
