"""Archives and URL filters on small made-up pages."""

import re

import pytest

from zonewise.llm import urls, warc
from zonewise.session import Workspace

RECORD = "WARC/1.1\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"


@pytest.fixture(scope="module")
def pages(spark):
    # Payloads hold whole records, as an archived archive would.
    rows = [(i, None if i % 7 == 0 else f"http://x.example/\n{i}", None if i % 11 == 0 else RECORD * (i % 9) + "tail " * (i % 50))
            for i in range(150)]
    return rows, spark.createDataFrame(rows + [(500, "u", "same" * 40), (501, "u", "same" * 40)],
                                       "page_id long, url string, html string").repartition(2)


@pytest.mark.parametrize("range_bytes", [500, 10_000, 1 << 24])
def test_archives_return_every_payload(spark, pages, range_bytes):
    rows, frame = pages
    ws = Workspace(spark)
    found = warc.read_archives(spark, warc.write_archives(frame, ws), ws, range_bytes).collect()
    by_id = {int(re.search(r"-?\d+", r.record_id)[0]): r for r in found}
    assert len(found) == len(by_id) == len(rows) + 2
    for i, _, html in rows:
        if by_id[i].record_type == "response":
            assert bytes(by_id[i].payload).decode() == (html or "")
        assert by_id[i].payload_length == len((html or "").encode())
    assert by_id[501].record_type == "revisit" and by_id[501].refers_to == "<urn:page:500>"
    assert by_id[501].payload_digest == by_id[500].payload_digest and by_id[501].payload_length == 160


def test_a_damaged_archive_is_an_error_or_kept_up_to_the_damage(spark, tmp_path):
    good = RECORD * 3
    (tmp_path / "damaged.warc").write_bytes((good + "junk" + good).encode())
    with pytest.raises(ValueError, match="breaks off"):
        warc.read_archives(spark, str(tmp_path), Workspace(spark))
    assert warc.read_archives(spark, str(tmp_path), Workspace(spark), damaged="keep").count() == 3


def test_no_pages_make_no_records(spark, pages):
    ws = Workspace(spark)
    assert warc.read_archives(spark, warc.write_archives(pages[1].where("false"), ws), ws).count() == 0


def test_longest_rule_wins_and_the_model_judges_the_rest(spark):
    rules = [urls.Rule("allow", "net", "/"), urls.Rule("block", "a.net", "/x/"), urls.Rule("allow", "a.net", "/x/y")]
    # Labels are made up for this test.
    labelled = spark.createDataFrame([(f"http://{w}{i}.info/p", int(w == "casino")) for w in ("casino", "library") for i in range(9)],
                                     "url string, blocked int")
    rows = ["http://B.A.net/x/1?q", "http://a.net/x/yz", "http://a.net", "http://ba.net/x/1", "ftp://big-casino.info#/x",
            "https://town-library.info/x", None, "no scheme", ""]
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id int, url string")
    found = [(r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages, labelled, rules).orderBy("page_id").collect()]
    assert found[:6] == [("b.a.net", "/x/1", "a.net/x/", "block"), ("a.net", "/x/yz", "a.net/x/y", "allow"),
                         ("a.net", "", None, found[2][3]), ("ba.net", "/x/1", "net/", "allow"),
                         ("big-casino.info", "", None, "block"), ("town-library.info", "/x", None, "allow")]
    assert all(row[:3] == ("", "", None) for row in found[6:])
    assert urls.judge_urls(pages.where("false"), labelled, rules).count() == 0


def test_headers_of_any_length_are_read(spark):
    # Payloads full of record magic, and urls that are longer than what is read beyond a range.
    rows = [(i, f"http://x.example/{i}{'q' * (100_000 * (i % 3))}", "WARC/1.1\r\n" * 20_000 + str(i)) for i in range(7)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    for range_bytes in (150_000, 1 << 24):
        ws = Workspace(spark)
        found = {r.target_uri: bytes(r.payload).decode() for r in warc.read_archives(spark, warc.write_archives(frame, ws), ws, range_bytes)
                 .collect()}
        assert found == {url: html for _, url, html in rows}
