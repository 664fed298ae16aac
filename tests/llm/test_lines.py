"""Common lines against a plain count, on small made-up rows with nulls, empty lines, ties and repeated rows."""

import re
from collections import Counter

import pytest

from zonewise.llm import lines
from zonewise.session import Workspace

EDGES = " \t\n\x0b\x0c\r"


def key(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(EDGES))


TEXTS = [None, "", "\n\n", " Share this \nfirst", "share THIS\r\nsecond\n\nÉtÉ", "share this\nétÉ\nshare this", "Été\nlonely",
         " share this\nx", *["footer\nsame text\nShare this\t"] * 3, "footer", "x\nfooter "]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    # Ids repeat, with equal and with other texts; a column has the name of the result.
    path = str(tmp_path_factory.mktemp("docs") / "documents")
    rows = [(i % 9 if i else None, text, "x") for i, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, deduped string").repartition(7).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("least_docs, least_chars, batches", [(1, 1, 1), (3, 1, 7), (3, 2, 7), (4, 1, 5), (2, 0, 1), (6, 1, 7)])
def test_common_lines_go_everywhere(spark, docs, least_docs, least_chars, batches):
    n = Counter(k for text in TEXTS for k in {key(line) for line in (text or "").split("\n")} if len(k) >= least_chars)
    want = []
    for i, text in enumerate(TEXTS):
        held = (text or "").split("\n")
        kept = [line for line in held if len(key(line)) < least_chars or n[key(line)] < least_docs]
        want.append((i % 9 if i else None, text, "\n".join(kept), len(held), len(held) - len(kept)))
    found = lines.drop_common_lines(docs, Workspace(spark), lines.file_batches(docs, batches), least_docs, least_chars)
    assert found.columns == ["doc_id", "text", "deduped"]
    assert sorted(((r.doc_id, r.text, *r.deduped) for r in found.collect()), key=str) == sorted(want, key=str)


def test_batches_hold_every_row_once(docs):
    batches = lines.file_batches(docs, 3)
    assert len(batches) == 3 and sum(batch.count() for batch in batches) == len(TEXTS)


def test_known_lines_are_not_counted_again_and_runs_are_merged(spark):
    runs = lines.LineRuns(Workspace(spark), least_docs=2)
    for day in range(5):
        runs.add(spark.createDataFrame([(f"every day\nonly {day}",), (f"every day\nsince {day // 2}",)], "text string"))
    assert [len(level) for level in runs.levels] == [1, 1]
    merged, last = (next(iter(level.values())) for level in reversed(runs.levels))
    assert sorted(r.n for r in merged.collect()) == [1, 1, 1, 1, 2, 2, 2]
    assert sorted(r.n for r in last.collect()) == [1, 1]  # "every day" is known by then
    assert runs.common().count() == 3


def test_no_documents(spark, docs):
    empty = docs.where("false")
    assert lines.drop_common_lines(empty, Workspace(spark)).count() == 0
