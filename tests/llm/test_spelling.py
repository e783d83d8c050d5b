"""Spelling variants against a comparison of all pairs of words, in made-up texts."""

import random
from collections import Counter

from opsledger.llm.spelling import LETTERS, lower_ascii, spelling_variants
from opsledger.session import run_folder

ROW = "doc_id long, text string, word string, n int"


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_variants(texts):
    counts = Counter(word for text in texts for word in LETTERS.findall(lower_ascii(text or "")))
    words = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {word: [other for other in words if one_edit(word, other)] for word in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-words[other], other), default=None)
        if best is not None and words[best] >= 2 * words[word]:
            forms[word] = best

    def root(word):
        return root(forms[word]) if word in forms else word

    return {(w, forms.get(w), root(w), n, len(near[w]), words.get(forms.get(w))) for w, n in words.items()}


def variants(spark, texts, **options):
    docs = spark.createDataFrame([(number, text, "x", 1) for number, text in enumerate(texts)], ROW)
    found = [tuple(row) for row in spelling_variants(docs, run_folder(spark, "spelling-test"), **options).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_variants_equal_brute_force(spark):
    pick = random.Random(3)
    words = ["".join(pick.choices("abcéÿ", k=pick.randrange(4, 8))) for _ in range(400)]
    texts = [" ".join(pick.choices(words, weights=[1 / (place + 1) for place in range(len(words))], k=400)) for _ in range(30)]
    for symbols in (2, 8):
        assert variants(spark, texts, symbols=symbols) == brute_variants(texts)


def test_forms_are_followed_to_the_last(spark):
    # Made-up spellings, each one letter from the next and half as frequent.
    chain = ["aaaaa", "aaaab", "aaabb", "aabbb", "abbbb", "bbbbb"]
    texts = [" ".join([word] * (3 << place)) for place, word in enumerate(chain)]
    found = {row[0]: row for row in variants(spark, texts)}
    assert {row[2] for row in found.values()} == {"bbbbb"}
    assert found["aaaaa"][1] == "aaaab" and found["bbbbb"][1] is None


def test_odd_texts(spark):
    long = "x" * 50_000
    texts = [None, "", "12 34", f"{long} {long} {long}", f"{long}y {long}y {long}y " + f"{long}y " * 3, "École école École ÉCOLE"]
    found = variants(spark, texts)
    assert found == brute_variants(texts[4:5] + texts[3:4] + texts[5:])
    assert variants(spark, []) == set() and variants(spark, [None]) == set()
