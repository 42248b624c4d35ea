"""Operators on single texts, against plain versions and exact round trips. All texts are made up."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from bizreg.llm import html_text, language_id, near_dedup, packing, pseudonyms, quality_model, quality_rules, warc
from bizreg.llm.word_hashing import window_hashes, word_hashes
from bizreg.llm.word_tokens import PieceEncoder

ODD_TEXTS = ["", None, " \t\n", "one", "a b c d", "A a Á á  x\ny" * 40, "é" * 5000, "the same five words here " * 30, "İstanbul ΣΑΣ 'LL \x1c x"]


def test_equal_words_have_equal_hashes():
    words = [w for t in ODD_TEXTS for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
    hashes = np.concatenate(list(word_hashes(ODD_TEXTS)))
    assert len(hashes) == len(words)
    assert len(set(zip(words, hashes.tolist(), strict=True))) == len(set(words)) == len(set(hashes.tolist()))
    big = "word " * 400_000
    assert len(next(word_hashes([big]))) == 400_000
    assert len(window_hashes(next(word_hashes(["a b c"])), 5)) == 1


def test_repeated_words_match_a_plain_count():
    rng = random.Random(3)
    for _ in range(50):
        words = [rng.choice("abc") for _ in range(rng.randint(0, 60))]
        runs = Counter(tuple(words[i: i + 5]) for i in range(len(words) - 4))
        inside = {j for i in range(len(words) - 4) if runs[tuple(words[i: i + 5])] > 1 for j in range(i, i + 5)}
        assert quality_rules.repeated_words(next(word_hashes([" ".join(words)]))) == len(inside)


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    common, a, b = (rng.integers(0, 1 << 63, n, dtype=np.uint64) for n in (900, 50, 50))
    agree = (near_dedup.signature(np.append(common, a)) == near_dedup.signature(np.append(common, b))).mean()
    assert abs(agree - 0.9) < 0.12


def test_tokens_equal_the_tokenizer():
    encoder = PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [t for t in ODD_TEXTS if t] + ["It's 12,5% — don't <|endoftext|> x²\xa0y", "Ünïcode, ß; \x85 µ Ÿ", "a\x1cb c"]
    for text in texts:
        ids = encoder._tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids


def test_evolved_packings_hold_every_piece_once_within_the_limit():
    rng = np.random.default_rng(5)
    for n in (0, 1, 7, 300):
        lengths = rng.integers(1, 2048, n)
        solution = packing.evolve(lengths, [], 2048, seed=1)
        assert sorted(i for g in solution for i in g) == list(range(n))
        assert all(lengths[g].sum() <= 2048 for g in solution)
        assert packing.fewest_possible(lengths, 2048) <= len(solution) <= packing.fewest_possible(lengths, 2048) * 1.03 + 1


def test_pseudonyms_keep_formats_and_links():
    replace = pseudonyms.pseudonymiser(b"test key")  # all values below are invented
    text = "Ann a.b7@mail.example.com, +1 (017) 555-7713, 4111 1111 1111 1111, 2021-02-28, 10.0.0.7, token = \"0123456789abcdef0123\""
    new, n = replace(text)
    assert n == 6 and replace(f"x {text}")[0] == f"x {new}"
    card = re.search(r"\d{4} \d{4} \d{4} \d{4}", new)[0].replace(" ", "")
    assert pseudonyms.luhn_digit(card[:-1]) == card[-1] != ""
    assert re.search(r"[12]\d{3}-\d\d-\d\d", new) and "4111" not in new and "a.b7@" not in new
    spellings = [replace(v)[0] for v in ("+1 017 555 7713", "+10175557713", "+1 (017) 555-7713")]
    assert len({re.sub(r"\D", "", v) for v in spellings}) == 1 and spellings[1] != "+10175557713"
    for clean in ("", None, "Version 2.0 of page 12, in 2021.", "2021-02-30", "4111 1111 1111 1112", "at 1700000000001 ms"):
        assert replace(clean) == (clean, 0)
    cipher = pseudonyms.FormatCipher(b"k")
    assert sorted(cipher.number(i, 1000, "t") for i in range(1000)) == list(range(1000))


@pytest.mark.parametrize(("page", "text"), [
    (None, ""), ("", ""), ("<nav>menu</nav>", ""), ("a &amp; b", "a & b"),
    ("<head><title>T</title></head><body><nav><a>Home</a></nav><div class='ad'>Buy</div><article><h1>Head</h1>"
     "<p>One <b>bo</b>ld\n line.<br><p>Two<script>var t='</p>';</script></article><footer>(c)</footer>", "Head One bold line. Two"),
    ("<div class=sidebar>Links</div><p>A long paragraph of the main text, with several words.</p><form>Name <input></form>"
     "<p>It goes on.</p><div id='comments'><p>Nice!</p></div>", "A long paragraph of the main text, with several words. It goes on."),
])
def test_main_text(page, text):
    assert html_text.main_text(page) == text


def test_chains_skip_false_records():
    offsets, successors = np.array([0, 40, 100, 130, 200]), np.array([100, 60, 200, -1, 300])
    assert warc.enclosing_records(offsets, successors).tolist() == [0, 0, 100, 100, 200]


def test_languages_are_told_apart():
    rng = random.Random(2)
    sounds = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "ei", "ung", "ver"]}
    made = [(" ".join("".join(rng.choices(s, k=3)) for _ in range(40)), lang) for lang, s in sounds.items() for _ in range(60)]
    net = language_id.train([t for t, _ in made[::2]], [v for _, v in made[::2]])
    names, scores = language_id.predict(net, [t for t, _ in made[1::2]] + ["12\u00bd \u00b2!", None, ""])
    assert names == [v for _, v in made[1::2]] + ["und"] * 3
    assert scores[-3:].tolist() == [0, 0, 0] and (scores <= 1).all()


def test_grades_follow_marked_words():
    rng = random.Random(4)
    marks, texts, grades = ["vile", "dull", "fine"], [], []
    for _ in range(300):
        grades.append(rng.randrange(3))
        texts.append(" ".join(rng.choices("abcdefghij", k=12)) + " " + marks[grades[-1]])
    model = quality_model.fit(quality_model.text_features(texts), np.array(grades), 3)
    chances = model.reaching(quality_model.text_features(texts))
    assert ((chances > 0.5).sum(axis=1) == np.array(grades)).mean() > 0.98 and (chances[:, 0] >= chances[:, 1]).all()


def test_rules_reject_the_patterns_that_bad_texts_share():
    patterns = np.array([[1, 1, 0], [1, 1, 1], [-1, 0, -1], [-1, 1, -1]])
    assert (quality_rules.learn_posteriors(patterns, np.array([50.0, 30, 10, 10])) > 0.5).tolist() == [True, True, False, False]
