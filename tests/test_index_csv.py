"""The published index read from CSV files whose headers differ."""

from __future__ import annotations

import datetime as dt
import gzip

import pytest

from hearth.plans.index import ingest_index_csv
from hearth.sources.index_csv import long_tables

JAN, FEB = dt.date(2020, 1, 31), dt.date(2020, 2, 29)


def test_each_file_is_read_by_its_own_header(spark, tmp_path, store_root):
    # Hand-written files: other column order, extra columns, months of their own, quoted line breaks.
    folder = tmp_path / "csv"
    folder.mkdir()
    (folder / "states.csv").write_text(
        "RegionID,SizeRank,RegionName,RegionType,StateName,1999-12-31,2020-01-31,2020-02-29\n"
        '1,0,"Nord, ""Ost""",state,,5,100.5,\n'
        "1,0,\"Nord, \"\"Ost\"\"\",state,,5,100.5,\n"
        '2,1, Å ,state,"",5,1e3,NaN\n'
    )
    (folder / "areas one.csv").write_bytes(
        '2020-01-31,Metro,RegionName,RegionID,RegionType\n7,x,"Two\r\nlines",3,city\n,y,Plain,,city\n'.encode()
    )
    with gzip.open(folder / "later.csv.gz", "wt") as out:
        out.write("RegionID,2020-02-29\n9,1.5\n")
    (folder / "empty.csv").write_text("")
    (folder / "_notes.csv").write_text("not,data\n")
    rows = sorted(map(tuple, ingest_index_csv(spark, str(folder), root=store_root).collect()), key=str)
    state = (1, 'Nord, "Ost"', None, 0, "state")
    expected = [
        (*state, JAN, 100.5), (*state, FEB, None), (*state, JAN, 100.5), (*state, FEB, None),
        (2, " Å ", None, 1, "state", JAN, 1000.0), (2, " Å ", None, 1, "state", FEB, None),
        (3, "Two\r\nlines", None, None, "city", JAN, 7.0), (None, "Plain", None, None, "city", JAN, None),
        (9, None, None, None, None, FEB, 1.5),
    ]
    assert rows == sorted(expected, key=str)


def test_files_of_one_header_share_a_scan(spark, tmp_path):
    for name in ("a", "b", "c"):
        (tmp_path / f"{name}.csv").write_text(f"RegionID,2020-01-31,2020-02-29\n{ord(name)},1,2\n")
    (table,) = long_tables(spark, str(tmp_path), FEB)
    assert sorted((r.region_id, r.date, r.zhvi) for r in table.collect()) == [(i, FEB, 2.0) for i in (97, 98, 99)]


def test_bad_headers_are_errors(spark, tmp_path):
    (tmp_path / "a.csv").write_text("RegionID,2020-13-31\n1,2\n")
    with pytest.raises(ValueError):
        long_tables(spark, str(tmp_path))
    (tmp_path / "a.csv").write_text("RegionID,RegionID\n1,2\n")
    with pytest.raises(ValueError, match="more than once"):
        long_tables(spark, str(tmp_path))


def test_no_files_give_no_rows(spark, tmp_path, store_root):
    (tmp_path / "in").mkdir()
    assert ingest_index_csv(spark, str(tmp_path / "in"), root=store_root).count() == 0
