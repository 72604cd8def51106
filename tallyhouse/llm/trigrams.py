"""Boolean trigram queries that any text matching a pattern must satisfy."""

from __future__ import annotations

import re
from itertools import product

MOST_STRINGS = 64


def spelled(tree) -> set[str] | None:
    """All strings a parsed pattern matches, in lower case; None if they are too many."""
    found = {""}
    for kind, value in tree:
        name = str(kind)
        if name == "LITERAL":
            part = {chr(value).lower()}
        elif name == "SUBPATTERN":
            part = spelled(value[-1])
        elif name == "BRANCH":
            branches = [spelled(branch) for branch in value[1]]
            part = None if None in branches else set().union(*branches)
        elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            part = {chr(c).lower() for _, c in value}
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            part = spelled(value[2])
            part = part and part | {""}
        else:
            return None
        if part is None or len(found) * len(part) > MOST_STRINGS:
            return None
        found = {a + b for a, b in product(found, part)}
    return found


def trigram_query(pattern: str) -> list[set[str]] | None:
    """Alternatives, each a set of trigrams that must all occur in the lower-cased text.

    They come from the stretch of the pattern that spells the longest strings.  None if
    no stretch has three characters: such a pattern needs a full scan.
    """
    stretches, run = [], []
    for item in re._parser.parse(pattern):
        if spelled([item]) is None:
            run = []
        elif spelled([*run, item]) is None:
            run = [item]
        else:
            run = [*run, item]
        stretches.append(spelled(run))
    best = max(stretches, key=lambda strings: min(map(len, strings)), default={""})
    if min(map(len, best)) < 3:
        return None
    return [{s[i:i + 3] for i in range(len(s) - 2)} for s in sorted(best)]
