"""Naive reference implementations of the corpus operators, and a synthetic text generator for testing them."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = {
    "en": "th he in er an re on at en nd ing tion ly ed",
    "de": "ch sch ein ung ge be ver keit ie tz ü ö ß lich",
    "nl": "ij aa oo van het ge sch en de ui oe lijk je ee",
    "fr": "é è eau ou oi ai que ment elle aux eux ç le tre",
    "es": "ción ñ ó os as ado rr ll ez ja que mente í co",
}


def generate_prose(seed, num_words, language="en"):
    """Generate deterministic synthetic sentences from the given language's syllables."""
    rng = random.Random(f"{language} {seed}")
    syllables = SYLLABLES[language].split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    )


def lower_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def shingles(text, n=5):
    words = WORD.findall(lower_ascii(text or ""))
    return (
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))}
        if words
        else set()
    )


def find_similar_pairs(texts, n=5, threshold="0.75"):
    """Return the Jaccard similarity of each pair that meets the threshold, keyed by (smaller ID, larger ID)."""
    shingle_sets = {doc_id: shingles(text, n) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    pairs = {}
    for doc_id in sorted(shingle_sets):
        for other_id, overlap in Counter(
            other_id
            for shingle in shingle_sets[doc_id]
            for other_id in inverted_index[shingle]
        ).items():
            union_size = (
                len(shingle_sets[doc_id]) + len(shingle_sets[other_id]) - overlap
            )
            if overlap / union_size > 0.1 and Fraction(overlap, union_size) >= Fraction(
                threshold
            ):
                pairs[other_id, doc_id] = overlap / union_size
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    return pairs


def find_connected_components(nodes, edges):
    neighbours, roots = defaultdict(list), {}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return roots


def identifiers(text):
    """Return ``(kind, start, end)`` for each email address, IP address, card number and phone number in the text."""

    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value):
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def match_url_rule(url, rules):
    """Return the URL's host and path, and the name and verdict of the longest matching rule."""
    url_without_scheme = url.partition("://")[2] if url else ""
    host, path = re.match("([^/?#]*)([^?#]*)", url_without_scheme).groups()
    host = lower_ascii(host)
    matching_rules = [
        (len(domain + path_prefix), verdict, domain + path_prefix)
        for domain, path_prefix, verdict in rules
        if (host == domain or host.endswith("." + domain))
        and path.startswith(path_prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, None, None))
    return host, path, rule, verdict
