"""Event CSV files keep every value and bind each file to its own header."""

from __future__ import annotations

import pytest

from homelens.sources.event_csv import changed_rows, read_event_csv, write_event_csv

# Deliberately awkward texts, made up for the test.
TEXTS = [
    None, "", " ", '"', '""', 'say "On"', "\\", '\\"', "\\N", "\\\\N", "\\\\\\N", "a\\N", "a,b", "two\nlines", "\r\n", "x\r", " outer ",
    "\t", "null", "NaN", "21,5 °C", "é😀", "#", "'",
]


@pytest.fixture
def events(spark):
    rows = [(f"YH-0000000{home}", i, text, str(i), text) for home in (1, 2) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[:1], "home_id string, seq long, `event-time` string, `event-id` string, note string")


def test_every_text_comes_back_as_written(spark, events, tmp_path):
    write_event_csv(events, str(tmp_path / "log"))
    back = read_event_csv(spark, str(tmp_path / "log"))
    assert sorted(back.columns) == sorted([*events.columns, "path"])
    got = sorted(((r.home_id, int(r.seq), r["event-time"], r["event-id"], r.note) for r in back.collect()), key=repr)
    assert got == sorted(map(tuple, events.collect()), key=repr)


def test_changed_rows_respect_nulls_and_repeats(spark, events):
    assert changed_rows(events, events.repartition(5)).count() == 0
    fewer = events.dropDuplicates()
    assert [(r.seq, r.surplus) for r in changed_rows(events, fewer).collect()] == [(0, -1)]
    blank = events.na.fill({"note": "-"})
    changes = [(r.home_id[-1], r.note, r.surplus) for r in changed_rows(events, blank).collect()]
    assert sorted(changes, key=repr) == [("1", "-", 2), ("1", None, -2), ("2", "-", 1), ("2", None, -1)]


def test_files_with_other_columns_quoted_names_and_blank_headers(spark, tmp_path):
    (tmp_path / "YH-00000003-a.csv").write_bytes('﻿,event-id,"a,b",event-time\r\n0,53,"x\r\ny",07:00:00\r\n'.encode())
    (tmp_path / "b.csv").write_text("event-time,event-id\n08:00:00,7\n09:00:00,\n")
    rows = read_event_csv(spark, str(tmp_path)).select("home_id", "event-time", "event-id", "`a,b`").collect()
    assert sorted(map(tuple, rows), key=lambda r: r[1]) == [
        ("YH-00000003", "07:00:00", "53", "x\ny"), (None, "08:00:00", "7", None), (None, "09:00:00", None, None),
    ]
    (tmp_path / "c.csv").write_text("event-time\n08:00:00\n")
    with pytest.raises(ValueError, match="1 file.*c.csv"):
        read_event_csv(spark, str(tmp_path))
