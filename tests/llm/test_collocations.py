"""Phrases that stand together, against a plain count of all runs of words. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from veil.llm import collocations
from veil.llm.words import mix

DOCS = "doc_id long, text string, lang string, n long, phrase string"


def plain_collocations(rows, least, top, inside):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = set()
    for lang, seen in counts.items():
        phrases = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        held = {p[i : i + k] for p, a in phrases.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= inside * seen[p[i : i + k]]}
        scored = []
        for p, a in phrases.items():
            if p not in held:
                score, k = min((1000 * a * sizes[lang] // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return found


def texts():
    draw = random.Random(11)
    words = ["New", "york", "city", "is", "Ümlaut", "a", "b", "new", "\x0btab", "é"]
    made = ["".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ", ", "\n", "."]) for _ in range(draw.randrange(90))) for _ in range(80)]
    return [*made, *["the very same words over and over"] * 12, "", "...", " \t ", "word"]


@pytest.mark.parametrize("settings", [{"least": 12, "top": 30}, {"least": 5, "top": 2000, "inside": 80}, {"least": 9, "top": 50, "most_filter_bits": 6}])
def test_collocations_equal_a_plain_count(spark, settings):
    rows = [(k, t, [None, "en", "und", ""][k % 4], 1, "x") for k, t in enumerate(texts())]
    rows += [(None, None, "en", None, None), (None, None, "only", None, None), rows[1], rows[1]]
    found = collocations.collocations(spark.createDataFrame(rows, DOCS), **settings).collect()
    plain = {"inside": 100, **settings}
    plain.pop("most_filter_bits", None)
    want = plain_collocations([(lang, text) for _, text, lang, _, _ in rows], **plain)
    assert len(found) == len(want) > 30
    assert {tuple(r) for r in found} == want


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], DOCS)).collect() == []


def held_phrases(languages=("en", "de")):
    made = [t.encode() for t in texts()]
    bounds = np.cumsum([0] + [len(t) for t in made])
    return collocations.Phrases(np.frombuffer(b"".join(made), dtype=np.uint8), bounds, [languages[k % 2] for k in range(len(made))])


def test_colliding_fingerprints_are_told_apart():
    phrases = held_phrases()
    right, collided = Counter(), Counter()
    for width in (1, 2, 3):
        at, found = phrases.fingerprints(width)
        for k in at.tolist():
            right[phrases.languages[phrases.language[k]], phrases.text(k, width)] += 1
        # only eight different fingerprints are left
        collocations._add_verified(collided, phrases, at, mix(found) & np.uint64(7), width, phrases.word_ids())
    assert collided == right


def test_colliding_words_are_told_apart():
    phrases = held_phrases()
    ids = phrases.word_ids()
    phrases.words.hash = phrases.words.hash & np.uint64(3)
    again = phrases.word_ids()
    spelt = [phrases.text(k, 1) for k in range(len(ids))]
    assert len(set(spelt)) == len(set(again.tolist())) == len(set(zip(spelt, again.tolist(), strict=True))) == len(set(ids.tolist()))
