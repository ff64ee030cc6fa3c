import re
import time
from collections import Counter

import numpy as np
import pytest

from slotwise.llm import licenses


def words(text: str) -> list[str]:
    return re.sub(r"[!-/:-@\[-`{-~]", " ", text.lower()).split()


def dice(a: list[str], b: list[str]) -> float:
    a, b = (Counter(zip(x, x[1:])) for x in (a, b))
    return 2 * (a & b).total() / (a.total() + b.total())


def best_by_hand(text: str, notices, whole) -> float:
    """The highest similarity of any run of sentences or lines with any template, all of them compared."""
    pieces = [words(x) for x in re.split(r"\. |\n", text)]
    runs = [sum(pieces[i:j], []) for i in range(len(pieces)) for j in range(i + 1, len(pieces) + 1)]
    variants = {x.decode() for x in licenses.VARIANTS}
    best = 0.0
    for templates, strict in ((notices, True), (whole, False)):
        for _, template in templates:
            own = words(template)
            for run in runs:
                if len(run) > 1 and not (strict and variants & {*own} and variants & {*own} != variants & {*run}):
                    best = max(best, dice(run, own))
    return best


def test_best_match_equals_comparison_with_every_template():
    random = np.random.default_rng(4)
    notices = [x for x in licenses.TEMPLATES if len(x[1]) < 300][::5]
    whole = [("Long", "Do as you like with this text. Section 1 says so. Section 2 repeats it for good measure")]
    scanner = licenses.Scanner(notices, whole, licenses.SIMILARITY)
    hits = 0
    for _ in range(150):
        parts = [notices[i][1] for i in random.integers(0, len(notices), 2)] + [whole[0][1], "Some other words", "and more of them here"]
        made = " ".join(parts[i] + random.choice([". ", "\n", " "]) for i in random.integers(0, len(parts), 3)).split(" ")
        text = " ".join(x if random.random() > 0.04 else "changed" for x in made)
        expected, found = best_by_hand(text, notices, whole), scanner.scan(text.encode())
        hits += expected >= licenses.SIMILARITY
        assert (found[0]["similarity"] if found else 0) == pytest.approx(expected if expected >= licenses.SIMILARITY - 1e-12 else 0), text
    assert hits > 50


@pytest.mark.parametrize(("title", "expected"), [
    ("MIT License", ["MIT"]), ("ISC License", ["ISC"]), ("Apache License 2.0", ["Apache-2.0"]), ("Foo License", []),
    ("GNU General Public License v3.0", ["GPL-3.0"]), ("GNU General Public License v2.0", ["GPL-2.0"])])
def test_sentence_that_points_to_the_license_file(title, expected):
    scanner = licenses.Scanner(licenses.TEMPLATES, licenses.full_texts(), licenses.SIMILARITY)
    text = f"# Project\n\nThis project is licensed under the {title} - see the [LICENSE.md](LICENSE.md) file for details.\n"
    assert [x["license"] for x in scanner.scan(text.encode())] == expected


def test_many_notices_take_time_in_proportion():
    scanner = licenses.Scanner(licenses.TEMPLATES, licenses.full_texts(), licenses.SIMILARITY)
    line = b"Licensed under the Apache License, Version 2.0.\n"
    spent = []
    for times in (10_000, 40_000):
        start = time.process_time()
        assert len(scanner.scan(line * times)) == times
        spent.append(time.process_time() - start)
    assert spent[1] < 8 * spent[0]
