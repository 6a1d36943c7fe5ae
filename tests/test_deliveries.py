"""Yearly deliveries: nothing changes on the way, and incomplete folders are named. All rows are made up."""

import logging

import pytest

from costlens.sources.deliveries import KINDS, account_for_reports, import_deliveries, read_feed, write_feed
from costlens.sources.feeds import REPORT_CELLS, REPORT_TEXTS

TEXTS = ["", None, " ", "  00100 ", '"', 'a "b", c', "line\nbreak", "cr\r\nlf", "\r", "Ãé  ", "\\", "\\n", '\\"', "#", "NULL", ",", "'", "x" * 100_000, '""', "a\tb", "\n"]


def test_texts_come_back_as_they_were(spark, tmp_path):
    rows = [(i, "S200001", t, " 1", t) for i, t in enumerate(TEXTS)]
    write_feed(spark.createDataFrame(rows, REPORT_TEXTS), str(tmp_path / "2020/alpha"))
    back = read_feed(spark, [str(tmp_path / "2020/alpha")], REPORT_TEXTS).orderBy("report_id").collect()
    assert [tuple(r) for r in back] == [(*row, 2020) for row in rows]


def test_numbers_come_back_as_they_were(spark, tmp_path):
    values = [0.1, -0.0, 1e300, 5e-324, 123456789.123456789, None, float("inf"), 1 / 3]
    rows = [(i, None, " 00100", "O0100", v) for i, v in enumerate(values)]
    write_feed(spark.createDataFrame(rows, REPORT_CELLS), str(tmp_path / "2020/nmrc"))
    back = read_feed(spark, [str(tmp_path / "2020/nmrc")], REPORT_CELLS).orderBy("report_id").collect()
    assert [tuple(r) for r in back] == [(*row, 2020) for row in rows]


def delivered(root, year, **files):
    folder = root / f"HOSP10FY{year}"
    folder.mkdir()
    for kind, text in files.items():
        (folder / f"hosp10_{year}_{kind.upper()}.CSV").write_text(text)


def test_incomplete_folders_are_skipped_and_named(spark, tmp_path, caplog):
    report = lambda key: ",".join([str(key), "1", " 010001", *[""] * 4, "03/01/2021", *[""] * 10]) + "\n"
    delivered(tmp_path, 2020, rpt=report(1) + report(2), nmrc="1,G000000,00100,00100,5.5\n1,G000000,00100,00100,5.5\n", alpha='1,S200001,1,1,"a\nb"\n1,S200001,1,2,""\n1,S200001,1,3,\n')
    delivered(tmp_path, 2021, rpt=report(3), alpha="3,S200001,1,1,a\n")
    (tmp_path / "readme.txt").write_text("not a delivery")
    with caplog.at_level(logging.WARNING):
        found = import_deliveries(spark, str(tmp_path))
    assert [(folder.rsplit("/")[-1], missing) for folder, missing in found.skipped.items()] == [("HOSP10FY2021", ["nmrc"])]
    assert "HOSP10FY2021: no nmrc file" in caplog.text
    assert sorted(map(tuple, account_for_reports(found).collect())) == [
        (1, 2020, " 010001", "03/01/2021", 2, 11.0, 2, 3), (2, 2020, " 010001", "03/01/2021", 0, None, 0, 0)]


def test_only_incomplete_folders_or_none(spark, tmp_path):
    delivered(tmp_path, 2021, rpt="1\n")
    found = import_deliveries(spark, str(tmp_path))
    assert account_for_reports(found).count() == 0 and list(found.skipped.values()) == [list(KINDS)[1:]]
    with pytest.raises(FileNotFoundError):
        import_deliveries(spark, str(tmp_path / "missing"))


def test_a_row_that_does_not_fit_ends_the_import(spark, tmp_path):
    delivered(tmp_path, 2020, nmrc="1,G000000,00100,00100,many\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_feed(spark, [str(next((tmp_path / "HOSP10FY2020").iterdir()))], REPORT_CELLS).collect()
