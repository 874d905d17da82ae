"""Synthetic text generators and pure-Python reference implementations of the operators."""

import itertools
import random
import re
from collections import Counter
from collections.abc import Hashable, Iterable

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": ["ka", "ri", "to", "mu", "sen", "ya", "no", "shi"],
    "lu": ["lou", "é", "ver", "an", "que", "ti", "eau", "ç"],
    "zo": ["zor", "bl", "ung", "ä", "kt", "sch", "ei", "pf"],
}


def generate_text(seed: object, n_words: int, lang: str = "ka") -> str:
    """Generate ``n_words`` random words in a synthetic language."""
    rng = random.Random(str(seed))
    lengths = [rng.randint(1, 4) for _ in range(n_words)]
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=length)) for length in lengths
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"edit{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def tokenize_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def shingles_of(text: str | None) -> set[tuple[str, ...]]:
    """Return the five-word shingles. A text of one to four words yields a single shingle."""
    words = tokenize_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node id to the smallest id in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def repeated_ranges(
    texts: list[str | None], min_bytes: int
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte ranges covered by repeats of at least ``min_bytes`` bytes."""

    def get_windows(data: bytes) -> list[bytes]:
        return [
            data[offset : offset + min_bytes]
            for offset in range(len(data) - min_bytes + 1)
        ]

    encoded = [(text or "").encode() for text in texts]
    counts = Counter(itertools.chain.from_iterable(map(get_windows, encoded)))
    ranges_per_text = [[] for _ in texts]
    for ranges, data in zip(ranges_per_text, encoded):
        for offset, window in enumerate(get_windows(data)):
            if counts[window] > 1:
                start = (
                    ranges.pop()[0] if ranges and ranges[-1][1] >= offset else offset
                )
                ranges.append((start, offset + min_bytes))
    return ranges_per_text
