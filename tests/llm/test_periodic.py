"""Runs of words against a scan for every period, on texts that the test makes."""

import random

import numpy as np
import pytest

from zonewise.llm import periodic


def scan(text: list) -> list[tuple[int, int, int]]:
    """Runs found by comparing each word with the one a period later, for every period."""
    runs = {}
    for period in range(1, len(text) // 3 + 1):
        start = 0
        while start + period < len(text):
            end = start
            while end + period < len(text) and text[end] == text[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(24, 3 * period):
                runs.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in runs.items()), key=lambda run: (run[0], run[2]))


def find(*texts: list) -> list[list[tuple[int, int, int]]]:
    bounds = np.cumsum([0, *map(len, texts)])
    values = periodic.mix(np.array([x for text in texts for x in text], np.uint64) + np.uint64(1))
    runs = periodic.find_runs(values, bounds)
    return [[(s - begin, n, p) for s, n, p in runs.tolist() if begin <= s < end] for begin, end in zip(bounds, bounds[1:])]


def made_up(seed: int) -> list[int]:
    """Random words around stretches that repeat, some of them inside each other."""
    draw = random.Random(seed)
    text: list[int] = []
    while len(text) < draw.randint(1, 700):
        words = draw.choice((1, 2, 3, 50))
        unit = [draw.randrange(words) for _ in range(draw.choice((1, 2, 3, 5, 7, 8, 13, 40, 64)))]
        text += (unit * draw.randint(1, 9))[:draw.randint(1, 300)] + [draw.randrange(99) for _ in range(draw.choice((0, 1, 5)))]
        if draw.random() < 0.3:
            text += text[-draw.randint(1, 90):] * 3
    return text


def test_runs_equal_a_scan_of_all_periods():
    texts = [[], [1], [1] * 23, [1] * 24, [1, 2] * 12, [1, 2, 3, 4, 5, 6, 7] * 3 + [1, 2], list(range(8)) * 3, *map(made_up, range(150))]
    assert find(*texts) == [scan(text) for text in texts]


def test_runs_do_not_cross_texts():
    assert find([1] * 20, [1] * 20) == [[], []]


def test_a_very_long_text():
    # Nearly every word has as many candidate distances as a block has places.
    text = ([1] * 100 + [2]) * 3000
    runs = find(text)[0]
    assert runs[:2] == [(0, 100, 1), (0, len(text), 101)] and len(runs) == 3001


def test_stretches_with_equal_hashes_are_told_apart():
    # Sums of powers of an odd number modulo 2**64 are equal for a Thue-Morse sequence and its complement.
    morse = [bin(i).count("1") % 2 for i in range(2048)]
    other = [1 - x for x in morse]
    text = morse + other + morse + [7]
    values = periodic.mix(np.array(text, np.uint64))
    stretches = periodic.Stretches(values)
    assert stretches.equal(np.array([0]), np.array([2048]), np.array([2048]))[0]
    assert find(text + morse * 3) == [scan(text + morse * 3)]


@pytest.mark.parametrize("scale", [1, 4, 32])
def test_differences_equal_plain_sums(scale):
    draw = np.random.default_rng(scale)
    blocks, windows = (draw.integers(0, periodic.PRIME, (3, n), np.uint64) for n in (scale, 2 * scale))
    windows[0, scale // 2:scale // 2 + scale] = blocks[0]
    want = [[sum((int(x) - int(y)) ** 2 for x, y in zip(block, window[k:])) % periodic.PRIME for k in range(scale)]
            for block, window in zip(blocks, windows)]
    assert periodic.squared_differences(blocks, windows).tolist() == want and want[0][scale // 2] == 0


def test_collapsed_texts(spark):
    chant = "we want more " * 9
    rows = [(1, f"Then\t{chant}they said"), (1, None), (2, ""), (None, " \n"), (3, "plain  text")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, runs string")
    found = periodic.collapse_runs(docs)
    assert found.columns == [*docs.columns, "collapsed"]
    texts = [r.collapsed.text for r in found.collect()]
    assert texts == ["Then we want more they said", "", "", "", "plain text"]
    report = {r.start: r for r in periodic.run_report(docs).collect()}
    assert (report[1].n_runs, report[1].length, report[1].period, report[1].exponent_milli) == (1, 27, 3, 9000)
    assert report[None].n_runs == 0 and report[None].period is None
    assert periodic.collapse_runs(docs.where("false")).count() == 0
